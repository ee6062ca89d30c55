"""CRM account matching for tenders that have no customer ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when, zeroifnull

from lakewright.execution import materialize
from lakewright.functions.logic import holds
from lakewright.operators.keyed import join_per_key
from lakewright.sources.datasets import read_dataset
from lakewright.sources.mail import sender_domain


def match_accounts(tenders: DataFrame) -> DataFrame:
    """Match each tender to an account by ``customer_id``, falling back to the sender's domain.

    The fallback picks the domain's most frequent account, breaking ties by the smallest ID.
    Duplicate tenders count once. ``candidate_count`` and ``account_share`` indicate how reliable
    a domain match is.
    """
    domain = sender_domain(col("raw_mail")).alias("sender_domain")
    senders = materialize(tenders.select("tender_id", "customer_id", domain).distinct())
    has_account = holds(col("customer_id") != "")
    counts = (
        senders.filter(has_account)
        .dropna()
        .groupBy("sender_domain", "customer_id")
        .count()
    )
    top_accounts = counts.groupBy("sender_domain").agg(
        min_by("customer_id", struct(-col("count"), "customer_id")).alias("guess"),
        count("*").alias("candidates"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    match_kind = when(has_account, "external_id").when(
        col("guess").isNotNull(), "domain"
    )
    return join_per_key(senders, top_accounts, ["sender_domain"], "left").select(
        "tender_id",
        "sender_domain",
        match_kind.otherwise("unmatched").alias("match_kind"),
        when(has_account, col("customer_id"))
        .otherwise(col("guess"))
        .alias("account_id"),
        when(~has_account, zeroifnull("candidates")).alias("candidate_count"),
        when(~has_account, col("share")).alias("account_share"),
    )


def tender_account_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tender to a CRM account by external ID, falling back to the sender's domain."""
    return match_accounts(read_dataset(spark, data_dir, "tender_mails"))
