import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from cohortqc.llm.corpus import read_corpus_table
from cohortqc.llm.licenses.index import BAND_SIZE, MatchConfig, TemplateIndex
from cohortqc.llm.licenses.scan import with_licenses
from cohortqc.llm.licenses.templates import DEFAULT_TEMPLATES, LicenseTemplate
from cohortqc.llm.queries import license_scan
from tests.llm.corpora import collect_by_doc_id, documents, make_prose, words


def shingles(text: str) -> set[tuple]:
    tokens = re.findall("[a-z0-9]+", text.lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


def test_detects_each_template_at_any_offset(spark):
    cases = [
        (template, offset)
        for template in DEFAULT_TEMPLATES
        for offset in (0, 1, 7, 30, 301)
    ]
    texts = [
        " ".join([*words(offset, i), template.text.upper(), *words(offset % 7, -i)])
        for i, (template, offset) in enumerate(cases)
    ]
    matches = collect_by_doc_id(
        with_licenses(documents(spark, enumerate(texts))), "licenses"
    )
    for i, (template, offset) in enumerate(cases):
        assert [match[:4] for match in matches[i]] == [
            (template.license, template.form, 1, offset)
        ]


def test_edited_text_matches_iff_containment_meets_threshold(spark):
    rng = Random(1)
    template = LicenseTemplate("Own", "text", " ".join(words(102, 0)))
    texts = []
    for i in range(400):
        tokens = template.text.split()
        for _ in range(rng.randint(4, 10)):
            tokens[rng.randrange(len(tokens))] = "changed"
        texts.append(
            " ".join(words(rng.randrange(300), i + 1) + tokens + words(200, i + 999))
        )
    matches = collect_by_doc_id(
        with_licenses(documents(spark, enumerate(texts)), [template]), "licenses"
    )
    containments = [
        len(shingles(text) & shingles(template.text)) / 100 for text in texts
    ]
    assert {0.79, 0.8} <= set(containments)
    for i, containment in enumerate(containments):
        assert [match.containment for match in matches[i]] == [containment] * (
            containment >= 0.8
        )


def test_lsh_band_count_guarantees_collision_probability():
    config = MatchConfig()
    for size in (1, 2, 10, 500):
        window = 3 * size
        n_shared = config.shingles_needed(size)
        jaccard = n_shared / (window + size - n_shared)
        assert (
            1 - (1 - jaccard**BAND_SIZE) ** config.bands_needed(size, window) >= 0.9999
        )
    with pytest.raises(ValueError):
        TemplateIndex([LicenseTemplate("Brief", "notice", "two words")], config)


def test_handles_edge_case_rows(spark):
    two_license_text = (
        f"All rights reserved. {make_prose(200_000, 1)} Under the MIT\nlicense"
    )
    rows = [(1, None), (2, ""), (3, two_license_text), (None, "CC BY-NC 4.0")]
    rows += [(4, "all rights"), (5, "reserved")]
    docs = documents(spark, [*rows, rows[3]]).withColumn("licenses", lit("stale"))
    result = with_licenses(docs.coalesce(1).orderBy("doc_id"))
    assert result.columns == docs.columns and result.count() == 7
    expected = {3: ["All-Rights-Reserved", "MIT"], None: ["CC-BY-NC-4.0"]}
    assert collect_by_doc_id(result, "licenses.license") == {
        1: [],
        2: [],
        4: [],
        5: [],
        **expected,
    }
    assert with_licenses(documents(spark, [])).isEmpty()
    assert not any(collect_by_doc_id(with_licenses(docs, []), "licenses").values())


def test_corpus_licenses_match_exact_shingle_containment(spark, study_dir):
    template_shingles = [
        (template.license, shingles(template.text)) for template in DEFAULT_TEMPLATES
    ]
    expected = {}
    for doc_id, text in collect_by_doc_id(
        read_corpus_table(spark, study_dir, "documents"), "text"
    ).items():
        doc_shingles = shingles(text)
        expected[doc_id] = ",".join(
            sorted(
                {
                    name
                    for name, required in template_shingles
                    if required <= doc_shingles
                }
            )
        )
    assert len(set(expected.values())) > 3
    assert collect_by_doc_id(license_scan(spark, study_dir), "licenses") == expected
