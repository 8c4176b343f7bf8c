"""Profile and clean the half-hourly user feed, which contains duplicate and conflicting records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import email_domain
from millrace.functions.times import utc_day, utc_time_text
from millrace.operators.profiling import (
    distinct_profile,
    null_profile,
    composite_key_sql,
)
from millrace.operators.quality import uniqueness_check
from millrace.operators.reshape import max_per_key
from millrace.session import stored
from millrace.sources.datasets import load

log = logging.getLogger(__name__)

VISIT_KEY = ("user_id", "user_first_touch_timestamp")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and non-null values in each column of the feed."""
    return null_profile(load(spark, data_dir, "users_dirty"))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for each column of the feed, its candidate key, and whole rows."""
    feed = load(spark, data_dir, "users_dirty")
    profile_exprs = {name: name for name in feed.columns} | {
        "id_and_first_touch": composite_key_sql(VISIT_KEY, required=["user_id"]),
        "complete_rows": composite_key_sql(feed.columns, required=feed.columns),
        "all_rows": composite_key_sql(feed.columns),
    }
    return distinct_profile(feed, profile_exprs)


def distinct_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with exact duplicates removed."""
    return load(spark, data_dir, "users_dirty").distinct()


def deduplicate(feed: DataFrame) -> DataFrame:
    """Return one row per user and first-touch timestamp, taking the maximum email and load time."""
    return max_per_key(feed.where("user_id IS NOT NULL"), VISIT_KEY)


def check_key_uniqueness(users: DataFrame) -> DataFrame:
    """Check that user_id and email are each unique, returning one result row per check."""
    id_check = uniqueness_check(users, ["user_id"], "no_duplicate_ids")
    return id_check.union(uniqueness_check(users, ["email"], "at_most_one_id"))


def user_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check user_id and email uniqueness in the deduplicated feed."""
    return check_key_uniqueness(deduplicate(load(spark, data_dir, "users_dirty")))


def clean(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, log the uniqueness checks, and add formatted first-touch columns and the email domain."""
    users = stored(deduplicate(feed))
    for check in check_key_uniqueness(users).collect():
        level = logging.INFO if check.passed else logging.WARNING
        log.log(
            level,
            "%s: %d of %d keys are repeated",
            check.check_name,
            check.violating_keys,
            check.keys_checked,
        )
    first_touch_col = "user_first_touch_timestamp"
    return users.withColumns(
        {
            "first_touch": F.timestamp_micros(first_touch_col),
            "first_touch_date": F.date_format(utc_day(first_touch_col), "MMM d, yyyy"),
            "first_touch_time": utc_time_text(first_touch_col),
            "email_domain": email_domain("email"),
        }
    )


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user feed deduplicated and enriched for reporting."""
    return clean(load(spark, data_dir, "users_dirty"))
