"""Privacy operators on made-up customer text (names, tax ids, e-mails and phones are invented)."""

from __future__ import annotations

import hashlib
import re


from strata.operators import privacy

# Invented values for the test, including formatted and bare tax ids and both phone styles.
TEXTS = [
    "ana.silva@example.com e outra ANA@EXAMPLE.COM.BR",
    "cpf 123.456.789-01 e 12345678901, nao 123456789012",
    "+55 11 91234-5678 ou (21) 98765-4321 ou 11912345678",
    "sem dados aqui",
    "",
    None,
    "x" * 5000 + "@" + "y" * 10,
]


def test_detect_matches_python_regex_counts(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = {r["pii_type"]: (r["rows_with_match"], r["matches"])
           for r in privacy.detect(df, "t", ["text"]).collect()}
    for kind, pattern in privacy.PII_PATTERNS.items():
        counts = [len(re.findall(pattern, t)) if t is not None else 0 for t in TEXTS]
        assert got[kind] == (sum(1 for c in counts if c > 0), sum(counts)), kind


def test_mask_keeps_length_and_nulls(spark):
    df = spark.createDataFrame([("123.456.789-01",), ("12345678901",), (None,)], "tax_id string")
    out = [r[0] for r in df.select(privacy.mask_all("tax_id")).collect()]
    assert out == ["*" * 14, "*" * 11, None]


def test_salted_hash_equals_sha256_of_salt_and_value(spark):
    df = spark.createDataFrame([("Ana@Example.com",), (None,)], "email string")
    out = [r[0] for r in df.select(privacy.sha256_hex("email", "pepper")).collect()]
    assert out == [hashlib.sha256(b"pepperAna@Example.com").hexdigest(), None]


def test_column_policy_hides_untagged_and_restricted_columns(spark):
    df = spark.createDataFrame([(1, "Ana", "North", 9.5)], "id int, name string, region string, amount double")
    tagged = privacy.tag_columns(df, {"id": "internal", "name": "pii", "region": "public"})
    assert privacy.visible_columns(tagged, "public").columns == ["region"]
    assert privacy.visible_columns(tagged, "internal").columns == ["id", "region"]
    assert privacy.visible_columns(tagged, "pii").columns == ["id", "name", "region"]


def test_row_policy_does_not_repeat_rows_for_repeated_grants(spark):
    sales = spark.createDataFrame([(1, "South"), (2, "North"), (3, "UNKNOWN")], "sale_id int, customer_region string")
    grants = spark.createDataFrame([("r1", "South"), ("r1", "South"), ("r2", "North")], "role_name string, region string")
    assert sorted(r[0] for r in privacy.row_policy(sales, grants, "r1").collect()) == [1]
    assert privacy.row_policy(sales, grants, "nobody").count() == 0
    assert privacy.row_policy(sales, grants, "r1").columns == ["sale_id", "customer_region"]
