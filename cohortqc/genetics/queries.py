"""Entry points for the call- and site-level analyses, each run on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.genetics import (
    alleles,
    concordance,
    coverage,
    duplicates,
    file_metrics,
    imputation,
    inbreeding,
    joint_vcf,
    phase_votes,
    phasing,
    relatedness,
    sites,
    sketches,
    targets,
    thresholds,
)
from cohortqc.sources.tables import read_lines, read_file_owners, read_table
from cohortqc.workspace import new_scratch_path


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls dropped at each filter stage per cohort, with a grand total."""
    return thresholds.compute_cohort_funnel(read_lines(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's counts under alternative depth and quality thresholds."""
    return thresholds.sweep_thresholds(read_lines(spark, data_dir))


def uncounted_heterozygotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's well-supported heterozygotes excluded by the phased-only filter."""
    return thresholds.summarize_uncounted_hets(read_lines(spark, data_dir))


def depth_quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint depth and quality distribution of each cohort's phased heterozygotes."""
    return thresholds.compute_depth_quality_histogram(read_lines(spark, data_dir))


def file_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard per-file QC metrics for diagnosing outlier het counts."""
    return file_metrics.compute_file_qc_metrics(read_lines(spark, data_dir))


def het_by_chromosome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count het calls per file and chromosome, to detect a missing chromosome or a single X."""
    return file_metrics.count_hets_by_chromosome(read_lines(spark, data_dir))


def het_density_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a genome track per cohort of passing calls in sliding one-megabase windows."""
    return sites.compute_het_density_windows(read_lines(spark, data_dir))


def het_rate_per_callable_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize het counts by callable length so they are comparable across files."""
    return coverage.compute_het_rate_per_callable_base(read_lines(spark, data_dir))


def homozygosity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of homozygosity, which can explain a low het count despite good data."""
    return coverage.find_homozygosity_runs(read_lines(spark, data_dir))


def site_genotype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genotypes per site, to detect artefact sites that inflate every sample's het count."""
    return coverage.count_site_genotypes(read_lines(spark, data_dir))


def call_rate_cleaned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hets per file excluding low-call-rate sites, and flag files that still fail often."""
    return sites.count_hets_after_call_rate_filter(read_lines(spark, data_dir))


def het_sharing_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's private, rare, common and cohort-specific sites."""
    return sites.compute_het_sharing_spectrum(read_lines(spark, data_dir))


def ancestry_site_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each ancestry group with a passing call at each common site."""
    return sites.compute_ancestry_site_frequencies(
        read_file_owners(spark, data_dir), read_lines(spark, data_dir)
    )


def site_iq_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare IQ between people with and without a passing call at each site."""
    return sites.compute_site_iq_association(
        read_file_owners(spark, data_dir), read_lines(spark, data_dir)
    )


def related_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files from relatives or from the same person, across all cohorts."""
    return relatedness.related_file_pairs(read_lines(spark, data_dir))


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into families, the connected components of the relatedness graph."""
    return relatedness.assign_family_groups(read_lines(spark, data_dir))


def unrelated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of files with no relatives or duplicate people."""
    return relatedness.select_unrelated_files(read_lines(spark, data_dir))


def approx_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who were sequenced more than once, regardless of ID or cohort."""
    return duplicates.find_duplicate_people(read_lines(spark, data_dir))


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of depth, genotype quality and site quality per cohort."""
    return sketches.estimate_depth_quantiles(read_lines(spark, data_dir))


def approx_distinct_het_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's distinct het site count and its contribution to the total."""
    return sketches.estimate_distinct_het_sites(read_lines(spark, data_dir))


def approx_frequent_het_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent het sites (heavy hitters), with approximate counts."""
    return sketches.find_frequent_het_sites(read_lines(spark, data_dir))


def joint_cohort_vcf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one multi-sample VCF per cohort and return the written records."""
    return joint_vcf.write_joint_vcfs(
        read_file_owners(spark, data_dir),
        read_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "joint"),
    )


def phase_unphased_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase every het call in the dense study, both with and without its file's known phase."""
    return phase_votes.phase_by_votes(read_table(spark, data_dir, "dense_lines"))


def phase_switch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dense cohort's switch error rate, cross-checking inferred and known phase."""
    return phase_votes.count_switch_errors(read_table(spark, data_dir, "dense_lines"))


def haplotype_phase_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unphased het call, phased where possible using phased samples' haplotypes."""
    return phasing.phase_calls(read_lines(spark, data_dir))


def het_counts_after_phasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hets per file before and after phasing, so unphased cohorts are counted too."""
    return phasing.count_hets_after_phasing(read_lines(spark, data_dir))


def rerun_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concordance between a person's files, to distinguish reruns from sample swaps."""
    return concordance.compute_rerun_concordance(read_lines(spark, data_dir))


def ld_pruned_inbreeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected heterozygosity at LD-pruned sites for each dense file."""
    return inbreeding.inbreeding(read_table(spark, data_dir, "dense_lines"))


def impute_missing_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the dosage of each missing genotype from samples that share nearby alleles."""
    return imputation.impute_dosages(read_table(spark, data_dir, "dense_lines"))


def cohort_coverage_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's well-covered files at each position, returned as intervals."""
    return coverage.build_coverage_track(read_lines(spark, data_dir))


def normalized_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allele in the dense files in minimal representation, with its own genotype."""
    return alleles.normalize_variants(read_table(spark, data_dir, "dense_lines"))


def variant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variant's representations in the dense files, and how often its position shifts."""
    return alleles.count_variant_representations(
        read_table(spark, data_dir, "dense_lines")
    )


def shared_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the regions that are well covered in at least half of the files with reference blocks."""
    return targets.shared_regions(read_lines(spark, data_dir))


def comparable_het_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hets per file within the shared regions, where genomes and panels are comparable."""
    return targets.target_het_counts(
        read_lines(spark, data_dir), shared_regions(spark, data_dir)
    )
