"""Customer accounts that belong to one person, found through the keys that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.joins import salted_join

SPACE = r"[\s\p{Z}]"


def tax_id_key(tax_id: str) -> Column:
    """Eleven digits without punctuation; anything else is no key."""
    digits = F.regexp_replace(tax_id, rf"[.\-]|{SPACE}", "")
    return F.when(digits.rlike(r"^[0-9]{11}\z"), F.concat(F.lit("tax:"), digits))


def email_key(email: str) -> Column:
    """A lower-case address without surrounding white space; text without an @ is no key."""
    address = F.lower(F.regexp_replace(email, rf"^{SPACE}+|{SPACE}+\z", ""))
    return F.when(address.contains("@"), F.concat(F.lit("mail:"), address))


def shared_key_links(accounts: DataFrame) -> DataFrame:
    """(a, b) from each account to the smallest one with the same key: as many links as accounts, not as pairs."""
    keyed = (accounts.select("customer_id", F.explode(F.array_compact(F.array(tax_id_key("tax_id"), email_key("email")))).alias("key"))
             .where("customer_id IS NOT NULL"))
    first = keyed.groupBy("key").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last")).where("b < last").select("key", "b")
    # One key may be on very many accounts (a shop's own address): its accounts are dealt over several tasks.
    return salted_join(keyed, first, "key").select(F.col("customer_id").alias("a"), "b")


def customer_identities(accounts: DataFrame) -> DataFrame:
    """customer_id, person_id (the person's smallest customer_id) and accounts (how many that person has).

    ``accounts`` has customer_id, tax_id and email; repeated customer ids are one account.
    """
    members = connected_components(shared_key_links(accounts))
    sizes = members.groupBy("component").agg(F.count("*").alias("accounts"))
    linked = members.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"), "accounts")
    everyone = accounts.select("customer_id").distinct()
    return everyone.join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"))
