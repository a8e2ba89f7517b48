"""Queries that run each operator with its default settings on the tables in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    every,
    isnotnull,
    isnull,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from cohortqc.llm import quality
from cohortqc.llm.chat.canonical import with_turns
from cohortqc.llm.chat.template import (
    extract_span_texts,
    parse_turns,
    apply_chat_template,
)
from cohortqc.llm.corpus import read_corpus_table
from cohortqc.llm.credentials.scan import PATTERNS, standard_formats, with_secrets
from cohortqc.llm.decontamination import find_leak_classes
from cohortqc.llm.licenses.scan import with_licenses
from cohortqc.llm.line_dedup import remove_duplicate_lines
from cohortqc.llm.mixing import sample_with_temperature
from cohortqc.llm.neardup.classes import cluster_near_duplicates
from cohortqc.llm.negatives.mining import mine_hard_negatives
from cohortqc.llm.packing.sequences import pack_documents
from cohortqc.llm.packing.tokens import with_token_ids
from cohortqc.llm.pii.patterns import PATTERN_KINDS
from cohortqc.llm.pii.scan import standard_model, with_pii_spans
from cohortqc.llm.spans import filter_pattern_spans, count_spans, format_spans
from cohortqc.llm.topics import with_topic_and_tokens
from cohortqc.llm.warc.reader import header, read_archives, resolve_revisits
from cohortqc.llm.warc.writer import PAGE_ID_HEADER, write_archives
from cohortqc.workspace import new_scratch_path, stored

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
ANCHOR_INTERVAL = 50


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans."""
    model = standard_model(spark)
    pii_df = with_pii_spans(_read_documents(spark, data_dir), model)
    return pii_df.select(
        "doc_id", *_span_report_columns(PATTERN_KINDS, model.kinds, kind_first=True)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""
    formats = standard_formats(spark)
    secrets_df = with_secrets(_read_documents(spark, data_dir), formats)
    report_cols = _span_report_columns(
        list(PATTERNS), sorted(formats.kinds), kind_first=False
    )
    return secrets_df.select("doc_id", *report_cols)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license count, license names and text matches for each document."""
    license_names = sort_array(array_distinct("licenses.license"))
    return with_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        size(license_names).cast("long").alias("n_licenses"),
        array_join(license_names, ",").alias("licenses"),
        to_json("licenses").alias("matches"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_duplicate_lines(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document with the benchmark items it contains and their overlap.

    Items matched only through boilerplate, such as a question stem, are grouped into one row.
    """
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    leaks_df = find_leak_classes(_read_documents(spark, data_dir), benchmark_df)
    return leaks_df.withColumn("tiles", to_json("tiles"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting small sources, languages and topics."""
    sample_df = sample_with_temperature(
        with_topic_and_tokens(_read_documents(spark, data_dir))
    )
    return sample_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and whether the policy keeps it.

    Rejected rows also have a ``reason`` and ``n_rescued``, the number of documents that would be
    kept without that rule.
    """
    metrics_df = stored(
        quality.compute_quality_metrics(_read_documents(spark, data_dir))
    )
    ablations_df = quality.compute_rule_ablations(metrics_df).select(
        col("rule").alias("reason"), "n_rescued"
    )
    # The ablation table has one row per rule, so it is safe to broadcast.
    verdicts_df = quality.apply_policy(metrics_df).join(
        broadcast(ablations_df), "reason", "left"
    )
    return verdicts_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failed_bits"))).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
        "reason",
        "n_rescued",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and summarise each page's record."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    index_df = read_archives(spark, folder).select(
        "record_id",
        "record_type",
        "refers_to",
        header(PAGE_ID_HEADER).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    return resolve_revisits(
        stored(index_df), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's checksum and position in a sequence.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces_df = pack_documents(
        with_token_ids(_read_documents(spark, data_dir), path, END_OF_DOCUMENT_ID)
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def training_triplets(embeddings_df: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all rows, using every 50th id as an anchor."""
    return mine_hard_negatives(embeddings_df, col("vec_id") % ANCHOR_INTERVAL == 0)


def chat_round_trip(records_df: DataFrame, multipart: bool = False) -> DataFrame:
    """Format each ``conv_id``'s JSON ``record``, then hash the parsed turns and loss-span text.

    If ``multipart`` is set, records with a non-null ``part`` are slices of one conversation and
    are concatenated only to compute its digests.
    """
    if not multipart:
        return _compute_chat_digests(_format_and_parse_chats(records_df))
    digests_df = _compute_chat_digests(
        _format_and_parse_chats(records_df.filter(isnull("part")))
    )
    parts_df = records_df.filter(isnotnull("part"))
    if parts_df.isEmpty():
        return digests_df

    def concat_parts(name: str) -> Column:
        return array_join(sort_array(collect_list(struct("part", name)))[name], "")

    all_parts_parsed = every(isnotnull("n_turns"))
    totals = [
        when(all_parts_parsed, F.sum(name)).alias(name)
        for name in ("n_turns", "formatted_chars")
    ]
    texts = [
        when(all_parts_parsed, concat_parts(name)).alias(name)
        for name in ("said", "trained")
    ]
    merged_df = (
        _format_and_parse_chats(parts_df, "part")
        .groupBy("conv_id")
        .agg(*totals, *texts)
    )
    return digests_df.union(_compute_chat_digests(merged_df))


def _format_and_parse_chats(records_df: DataFrame, *kept: str) -> DataFrame:
    formatted = col("formatted")
    parsed_df = apply_chat_template(with_turns(records_df)).select(
        "conv_id",
        *kept,
        parse_turns(formatted).alias("turns"),
        array_join(extract_span_texts(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    n_turns = array_size("turns").cast("long")
    return parsed_df.withColumns(
        {"n_turns": n_turns, "said": array_join(turn_texts, "")}
    )


def _compute_chat_digests(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _span_report_columns(
    pattern_kinds: Sequence[str], learned_kinds: Sequence[str], kind_first: bool
) -> list[Column]:
    spans = col("spans")
    kinds = (*pattern_kinds, *learned_kinds)
    return [
        *(
            count_spans(filter_pattern_spans(spans), kind).alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_pattern_spans(spans), kinds, kind_first), 256).alias(
            "base_sha256"
        ),
        format_spans(spans, kinds, kind_first).alias("spans"),
    ]
