"""Synthetic training data for users without labelled examples. Values are random, not real secrets."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from cohortqc.llm.invented import fill_template
from cohortqc.workspace import create_small_table

# Publicly documented access token formats, plus generic keys with no prefix.
CREDENTIAL_TEMPLATES = {
    "access": ("AKIA<base32 16>", "ASIA<base32 16>"),
    "hex": ("<hex 32>", "<hex 40>", "<hex 64>"),
    "upperhex": ("<HEX 32>", "<HEX 40>", "<HEX 64>"),
    "github": ("ghp_<alnum 36>", "gho_<alnum 36>", "ghu_<alnum 36>", "ghs_<alnum 36>"),
    "gitlab": ("glpat-<base64url 20>",),
    "google": ("AIza<base64url 35>",),
    "npm": ("npm_<alnum 36>",),
    "sendgrid": ("SG.<base64url 22>.<base64url 43>",),
    "slack": ("xoxb-<digit 10-13>-<digit 12-13>-<alnum 24>",),
    "stripe": ("sk_live_<alnum 24>", "sk_test_<alnum 24>", "rk_live_<alnum 24>"),
    "jwt": (
        "eyJhbGciOiJIUzI1NiIsInR5cCI6IkpXVCJ9.eyJ<base64url 40-160>.<base64url 43>",
        "eyJhbGciOiJSUzI1NiIsInR5cCI6IkpXVCJ9.eyJ<base64url 40-160>.<base64url 342>",
        "eyJ0eXAiOiJKV1QiLCJhbGciOiJIUzI1NiJ9.eyJ<base64url 40-160>.<base64url 43>",
    ),
    "encoded": ("<base64 40>", "<base64 43>="),
    "random": ("<alnum 32>", "<alnum 48>"),
}

# Negative examples: long strings that commonly appear in prose and source code.
NON_CREDENTIAL_TEMPLATES = (
    "<lower 16-28>",
    "<Word><word><word>",
    "<word>-<word>-<word>-<word>",
    "<word>_<word>_<word>_<word>",
    "<word><Word><Word><Word>",
    "<Word><Word><Word><Word><digit 0-2>",
    "<upper 3-9>_<upper 3-9>_<upper 3-9>",
    "<upper 16-24>",
    "<word>.<word>.<word>.<Word><Word>",
    "<word>.<word>/<word>/<digit 4>/<digit 2>/<word>-<word>.<lower 3-4>",
    "<word>-<digit 1>.<digit 1-2>.<digit 1-2>-<word><digit 2>",
    "<digit 16-24>",
)

_PLACEHOLDER_CHOICES = {"word": ("<lower 2-9>",), "Word": ("<upper 1><lower 2-8>",)}


def generate_synthetic_credentials(
    spark: SparkSession, per_kind: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``per_kind`` values for each ``kind``, plus as many negatives with a null ``kind``."""
    rng = Random(seed)
    rows = [
        (kind, fill_template(rng.choice(templates), rng, _PLACEHOLDER_CHOICES))
        for kind, templates in {
            **CREDENTIAL_TEMPLATES,
            None: NON_CREDENTIAL_TEMPLATES,
        }.items()
        for _ in range(per_kind)
    ]
    return create_small_table(spark, "kind string, value string", list(zip(*rows)))
