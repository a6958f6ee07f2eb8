"""Referral codes: sponsor lookups, credit audits and sponsor conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import clean_text, js_trim
from memberflow.operators.graph import downline_totals


def sponsor_code(c) -> F.Column:
    """A typed sponsor code: trimmed and upper-cased, '' when missing."""
    return F.upper(clean_text(c))


def code_owners(members: DataFrame) -> DataFrame:
    """(code, sponsor_id, sponsor_name, sponsor_refid): the member with the
    smallest id for each upper-cased refid."""
    return (members.filter(F.col("refid").isNotNull())
            .groupBy(F.upper("refid").alias("code"))
            .agg(F.min_by(F.struct(F.col("id").alias("sponsor_id"),
                                   F.col("full_name").alias("sponsor_name"),
                                   F.col("refid").alias("sponsor_refid")),
                          F.col("id")).alias("s"))
            .select("code", "s.*"))


def resolve_sponsors(validate_requests: DataFrame, members: DataFrame) -> DataFrame:
    """Validate referral codes: missing_code, valid (with sponsor) or invalid."""
    req = validate_requests.select("seq", sponsor_code("refid").alias("code"))
    j = req.join(code_owners(members), "code", "left")
    outcome = (F.when(F.col("code") == "", "missing_code")
               .when(F.col("sponsor_id").isNotNull(), "valid").otherwise("invalid"))
    valid = outcome == "valid"
    return j.select("seq", "code", outcome.alias("outcome"),
                    F.when(valid, F.col("sponsor_id")).alias("sponsor_id"),
                    F.when(valid, F.col("sponsor_name")).alias("sponsor_name"),
                    F.when(valid, F.col("sponsor_refid")).alias("sponsor_refid"))


def sponsor_counts(members: DataFrame) -> DataFrame:
    """(code, named): how many members name each code as their sponsor."""
    code = F.upper(js_trim("referredby"))
    return (members.filter(F.col("referredby").isNotNull())
            .groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("named")))


def referral_credit_audit(members: DataFrame) -> DataFrame:
    """Members whose stored counter differs from the members naming their code."""
    m = members.select("id", "refid", "referrals", F.upper("refid").alias("code"))
    j = m.join(sponsor_counts(members), "code", "left")
    recomputed = F.coalesce(F.col("named"), F.lit(0)).cast("bigint")
    stored0 = F.coalesce(F.col("referrals"), F.lit(0)).cast("bigint")
    return (j.filter(recomputed != stored0)
            .select("id", "refid", F.col("referrals").alias("stored"),
                    recomputed.alias("recomputed"), (recomputed - stored0).alias("difference")))


def sponsor_conversion(checkouts: DataFrame, members: DataFrame) -> DataFrame:
    """Per checkout sponsor code: sessions, paid, used, buyers, owning member."""
    code = sponsor_code("ref_code")
    paid = F.col("payment_status") == "paid"
    agg = (checkouts.select(code.alias("code"), "payment_status", "signup_used", "email")
           .filter(F.col("code") != "")
           .groupBy("code")
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.count_if(paid).alias("paid"),
                F.count_if(F.coalesce(F.col("signup_used"), F.lit(False))).alias("used"),
                F.count_distinct(F.when(paid, F.lower(js_trim("email")))).alias("buyers")))
    owners = code_owners(members).select("code", "sponsor_id")
    return agg.join(owners, "code", "left").select(
        "code", "sessions", "paid", "used", "buyers", "sponsor_id")


def credit_referrals(members: DataFrame, accepted_codes: DataFrame) -> DataFrame:
    """Add one credit per accepted signup to every member owning its code.

    ``accepted_codes`` has one row per accepted signup with its ``code``
    (already trimmed and upper-cased; '' gives no credit).
    """
    credits = (accepted_codes.filter(F.col("code") != "")
               .groupBy("code").agg(F.count(F.lit(1)).alias("credits")))
    m = members.select("id", "refid", "referrals", F.upper("refid").alias("code"))
    j = m.join(credits, "code", "left")
    c = F.coalesce(F.col("credits"), F.lit(0)).cast("bigint")
    after = F.when(c > 0, F.coalesce(F.col("referrals"), F.lit(0)).cast("bigint") + c) \
        .otherwise(F.col("referrals").cast("bigint"))
    return j.select("id", "refid", F.col("referrals").alias("referrals_before"),
                    c.alias("credits"), after.alias("referrals_after"))


def referral_tree_revenue(checkouts: DataFrame, members: DataFrame) -> DataFrame:
    """Paid checkout sales credited along the referral tree, per currency.

    A paid session counts for the member owning its sponsor code (the
    smallest id with that upper-cased refid): ``own_*`` are the sales under
    the member's own code, ``downline_*`` those under the codes of every
    member below it. Currency is trimmed and lower-cased, ``usd`` when
    missing; amounts of sessions without one count as sales with no
    revenue. Sales are summed per code and currency before anything joins,
    so a code that carries a large share of the sessions is one row.
    """
    currency = F.lower(js_trim(F.coalesce("currency", F.lit(""))))
    sales = (checkouts.filter(F.col("payment_status") == "paid")
             .select(sponsor_code("ref_code").alias("code"),
                     F.when(currency == "", "usd").otherwise(currency).alias("currency"), "amount_total")
             .filter(F.col("code") != "")
             .groupBy("code", "currency")
             .agg(F.count(F.lit(1)).alias("sales"),
                  F.coalesce(F.sum("amount_total"), F.lit(0)).alias("revenue_cents")))
    owners = code_owners(members).select("code", F.col("sponsor_id").alias("id"))
    weights = sales.join(owners, "code").select("id", "currency", "sales", "revenue_cents")
    totals = downline_totals(members, weights, ["currency"], ["sales", "revenue_cents"])
    return totals.join(members.select("id", "refid"), "id", "left").select(
        "id", "refid", "currency",
        F.col("own_sales").cast("bigint").alias("own_sales"),
        F.col("own_revenue_cents").cast("bigint").alias("own_revenue_cents"),
        F.col("downline_sales").cast("bigint").alias("downline_sales"),
        F.col("downline_revenue_cents").cast("bigint").alias("downline_revenue_cents"))
