"""Buyers and members over time: what each member is worth, how buyers get from
a request to a finished course, who stays active, and sales the gate turned away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import norm_email
from memberflow.functions.timeutil import utc_day
from memberflow.operators.graph import downline_totals
from memberflow.operators.progress import DEFAULT_CONFIG, CourseConfig, dedupe_progress
from memberflow.operators.referrals import code_owners, sponsor_code


def _month(ts: str) -> F.Column:
    return F.trunc(utc_day(ts), "month")


def cohort_retention(members: DataFrame, commands: DataFrame) -> DataFrame:
    """Members who joined in a month, and how many of them sent any course
    command in that month and in each later one the log covers."""
    joined = members.filter(F.col("created_at").isNotNull()).select(F.col("id").alias("user_id"),
                                                                    _month("created_at").alias("cohort"))
    active = (commands.select("user_id", _month("ts").alias("month")).distinct().join(joined, "user_id")
              .filter(F.col("month") >= F.col("cohort"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    first = commands.agg(F.min(_month("ts"))).scalar()
    last = commands.agg(F.max(_month("ts"))).scalar()
    months = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("members")).select(
        "cohort", "members", first.alias("first"), last.alias("last"))
    start = F.greatest("cohort", "first")
    # A cohort younger than the log has no month to report.
    months = months.select("cohort", "members", F.explode(
        F.when(start <= F.col("last"), F.sequence(start, F.col("last"), F.expr("INTERVAL 1 MONTH")))).alias("month"))
    n = F.coalesce("active", F.lit(0)).cast("bigint")
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return months.join(active, ["cohort", "month"], "left").select(
        "cohort", since.cast("int").alias("months_since"), "members", n.alias("active"),
        (n / F.col("members")).alias("share"))


def gate_lost_sales(contacts: DataFrame, gate: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per UTC day: complete checkout requests, those made while the sales
    gate was closed, and those of them whose buyer never paid from then on.

    ``contacts`` are cleaned requests, ``gate`` the gate at each request. A
    buyer's latest payment decides, so checkouts shrink to a row per buyer.
    """
    paid = (checkouts.filter(F.col("paid_at").isNotNull())
            .groupBy(norm_email("email").alias("email")).agg(F.max("paid_at").alias("last_paid_at")))
    r = (contacts.filter("complete").select("seq", "email").join(gate.select("seq", "ts", "open"), "seq")
         .join(paid, "email", "left"))
    lost = ~F.col("open") & F.coalesce(F.col("last_paid_at") < F.col("ts"), F.lit(True))
    return r.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("open")).alias("closed_requests"),
        F.count_if(lost).alias("lost_requests"), F.count_distinct(F.when(lost, F.col("email"))).alias("lost_buyers"))


def member_lifetime_value(members: DataFrame, owners: DataFrame, checkouts: DataFrame,
                          matrix: DataFrame) -> DataFrame:
    """Per member: paid purchases of its own, those under its referral code and
    under the codes of its whole downline, and its course progress.

    ``owners`` maps addresses to members, for purchases not linked to one;
    ``matrix`` is the effective progress. Cents count US dollars only, which is
    also what a missing currency means. Sales are summed per buyer and per code
    before they join, so a busy code or address is one row.
    """
    dollars = F.lower(F.coalesce("currency", F.lit(""))).isin("usd", "")
    sales = checkouts.filter(F.col("payment_status") == "paid").select(
        "user_id", F.when(F.col("user_id").isNull(), F.lower("email")).alias("address"),
        sponsor_code("ref_code").alias("code"),
        F.when(dollars, F.col("amount_total")).otherwise(0).alias("amount"))
    totals = [F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("amount"), F.lit(0)).alias("cents")]
    bought = sales.groupBy("user_id", "address").agg(*totals)
    own = (bought.join(owners.select("address", F.col("user_id").alias("owner")), "address", "left")
           .groupBy(F.coalesce("user_id", "owner").alias("id"))
           .agg(F.sum("sales").alias("own_sales"), F.sum("cents").alias("own_cents")))
    credited = (sales.filter(F.col("code") != "").groupBy("code").agg(*totals)
                .join(code_owners(members).select("code", F.col("sponsor_id").alias("id")), "code")
                .groupBy("id").agg(F.sum("sales").alias("sales"), F.sum("cents").alias("cents")))
    tree = downline_totals(members, credited, [], ["sales", "cents"]).select(
        "id", F.col("own_sales").alias("code_sales"), F.col("own_cents").alias("code_cents"),
        "downline_sales", "downline_cents")
    course = matrix.groupBy(F.col("user_id").alias("id")).agg(
        F.count_if(F.col("status") == "completed").alias("contents_completed"),
        F.sum("current_unit").alias("units_done"))
    figures = ["own_sales", "own_cents", "code_sales", "code_cents", "downline_sales", "downline_cents",
               "contents_completed", "units_done"]
    return (members.select("id").join(own, "id", "left").join(tree, "id", "left").join(course, "id", "left")
            .select("id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures]))


def buyer_journey(contacts: DataFrame, requests: DataFrame, checkouts: DataFrame, owners: DataFrame,
                  members: DataFrame, progress: DataFrame, config: CourseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per buyer address: first request, checkout session and payment, the
    member holding the address, and when it started and finished the entry book.

    ``contacts`` are cleaned requests, ``requests`` has their times. ``stage``
    names the last step reached, even if an earlier one was skipped.
    """
    asked = contacts.select("seq", F.col("email").alias("address")).join(requests.select("seq", "ts"), "seq").select(
        "address", F.col("ts").alias("requested"))
    opened = checkouts.select(norm_email("email").alias("address"), F.col("created_at").alias("opened"),
                              F.col("paid_at").alias("paid"), F.lit(True).alias("session"))
    buyers = (asked.unionByName(opened, allowMissingColumns=True).filter(F.col("address") != "").groupBy("address")
              .agg(F.min("requested").alias("first_request_at"), F.min("opened").alias("first_session_at"),
                   F.min("paid").alias("first_paid_at"), F.max("session").alias("session")))
    book = dedupe_progress(progress.filter(F.col("content_key") == config.entry_key)).select(
        "user_id", "started_at", "completed_at")
    people = (owners.select("address", "user_id")
              .join(members.select(F.col("id").alias("user_id"), F.col("created_at").alias("joined_at")), "user_id")
              .join(book, "user_id", "left"))
    stage = (F.when(F.col("completed_at").isNotNull(), "completed").when(F.col("started_at").isNotNull(), "started")
             .when(F.col("user_id").isNotNull(), "joined").when(F.col("first_paid_at").isNotNull(), "paid")
             .when(F.col("session"), "opened").otherwise("requested"))
    return buyers.join(people, "address", "left").select(
        "address", "first_request_at", "first_session_at", "first_paid_at", "user_id", "joined_at", "started_at",
        "completed_at", stage.alias("stage"))
