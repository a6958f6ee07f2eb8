"""Member reports: dashboard totals, profiles, search and paging, growth."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.functions.numbers import leading_int
from memberflow.functions.text import js_trim, like_term
from memberflow.functions.timeutil import ts_literal, utc_day
from memberflow.operators.ordered import keyed_row_number
from memberflow.session import broadcast_if_small, materialize

DEFAULT_SEARCH_TERM = "ma"
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
# Largest number of distinct search terms matched against members in one
# broadcast; more terms are matched in several such passes.
TERMS_PER_PASS = 2000
# Characters of the pieces by which longer terms are looked up.
PIECE = 3
MAX_BROADCAST_TERMS = 200_000
# Deepest result row (page times page size) served by a per-term group
# limit; deeper pages number a term's matches over ranges instead.
GROUP_LIMIT_ROWS = 1_000
# Page numbers from here on are past any result.
LAST_PAGE = 10**15


def top_referrers(members: DataFrame, k: int = 10) -> DataFrame:
    """The k members with the most stored referrals (ties: lowest id)."""
    top = (members.filter(F.col("referrals") > 0)
           .select("id", "full_name", "email", "refid", "referrals")
           .orderBy(F.desc("referrals"), F.asc("id"))
           .limit(k))
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("referrals"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "id", "full_name", "email", "refid", "referrals")


def member_stats(members: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """One row: members, sum of referral counters, members of the last 7 days."""
    since = F.timestamp_micros(F.unix_micros(ts_literal(as_of)) - F.lit(7 * 86400 * 1_000_000))
    return members.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.coalesce(F.sum("referrals"), F.lit(0)).cast("bigint").alias("total_referrals"),
        F.count_if(F.col("created_at") >= since).alias("users_last_7_days"),
    )


def member_profiles(members: DataFrame, view: str = "member") -> DataFrame:
    """Members without credentials, in one of the site's three shapes.

    ``member``: the 12-column profile with display defaults (referrals 0,
    is_admin false, lang 'es', empty country null). ``listing``: the admin
    list's 11 columns, only referrals defaulted. ``admin``: id, full_name,
    email, refid and is_admin of administrators.
    """
    if view == "member":
        return members.select(
            "id", "full_name", "email", "phone", "username", "refid", "referredby",
            F.coalesce("referrals", F.lit(0)).alias("referrals"),
            F.coalesce("is_admin", F.lit(False)).alias("is_admin"),
            "created_at",
            F.when(F.col("lang").isNull() | (F.col("lang") == ""), F.lit("es"))
            .otherwise(F.col("lang")).alias("lang"),
            F.when(F.col("country") == "", F.lit(None).cast("string"))
            .otherwise(F.col("country")).alias("country"),
        )
    if view == "listing":
        return members.select(
            "id", "full_name", "email", "phone", "refid", "referredby",
            F.coalesce("referrals", F.lit(0)).alias("referrals"), "is_admin", "created_at", "lang", "country")
    if view == "admin":
        return (members.filter(F.coalesce(F.col("is_admin"), F.lit(False)))
                .select("id", "full_name", "email", "refid", "is_admin"))
    raise ValueError(f"unknown profile view {view!r}")


def normalize_term(c) -> F.Column:
    return F.lower(js_trim(F.coalesce(c, F.lit(""))))


def _matches(term_col, members_prefix: str = "") -> F.Column:
    pattern = like_term(term_col)
    cols = [F.lower(F.col(members_prefix + c)) for c in ("full_name", "email", "refid")]
    hit = F.like(cols[0], pattern) | F.like(cols[1], pattern) | F.like(cols[2], pattern)
    return (term_col == "") | F.coalesce(hit, F.lit(False))


def search_members(members: DataFrame, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Members whose name, email or refid contains the term (LIKE, any case)."""
    t = normalize_term(F.lit(term))
    return members.filter(_matches(t)).select("id", "full_name", "email", "refid")


def _pieces(text: F.Column) -> F.Column:
    """All runs of PIECE characters of a text."""
    return F.when(F.length(text) >= PIECE, F.transform(
        F.sequence(F.lit(1), F.length(text) - (PIECE - 1)), lambda i: F.substring(text, i, F.lit(PIECE)))).otherwise(
            F.array().cast("array<string>"))


def match_terms(members: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, member columns...) for every distinct term and matching member.

    A term with three characters in a row that are no wildcards is looked up by
    them: members are joined on the pieces of their name, email and code, and
    only those that hold the term's rarest piece are compared. Shorter terms,
    and those with a backslash, are compared with every member.
    """
    literal = F.array_distinct(F.flatten(F.transform(F.split("term", "[%_]"), _pieces)))
    terms = terms.select("term").distinct().withColumn("piece", F.explode_outer(
        F.when(~F.contains("term", F.lit("\\")), literal)))
    terms = materialize(terms)
    held = F.flatten(F.array(*(_pieces(F.lower(F.coalesce(c, F.lit("")))) for c in ("full_name", "email", "refid"))))
    pieces = members.withColumn("piece", F.explode(F.array_distinct(held)))

    known = terms.filter(F.col("piece").isNotNull())
    counts = pieces.select("piece").join(known.select("piece").distinct(), "piece").groupBy("piece").count()
    rarest = materialize(known.join(counts, "piece", "left").groupBy("term").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "piece")).alias("r"))
        .filter(F.col("r.n") > 0).select("term", F.col("r.piece").alias("piece")))
    found = (pieces.join(broadcast_if_small(rarest, MAX_BROADCAST_TERMS), "piece").filter(_matches(F.col("term")))
             .select("term", *members.columns))
    return found.unionByName(_scan_terms(members, terms.filter(F.col("piece").isNull()).select("term")))


def _scan_terms(members: DataFrame, terms: DataFrame) -> DataFrame:
    """``match_terms`` by comparing all members with all terms, which are
    broadcast in passes of at most TERMS_PER_PASS."""
    passes = max(1, -(-terms.count() // TERMS_PER_PASS))
    out = None
    for i in range(passes):
        part = terms if passes == 1 else terms.filter(
            F.pmod(F.xxhash64("term"), F.lit(passes)) == i)
        j = members.join(F.broadcast(part), _matches(F.col("term")), "inner").select("term", *members.columns)
        out = j if out is None else out.unionByName(j)
    return out


def search_requests(parsed_requests: DataFrame) -> DataFrame:
    """Admin search requests with their term, page and page size. ``rejected``
    marks a negative page or page size, which the site answers with an error."""
    req = parsed_requests.filter(F.col("route") == "search_members")
    ps = leading_int(F.col("page_size"))
    pg = leading_int(F.col("page"))
    return req.select(
        "seq", "ts",
        F.coalesce(F.col("search"), F.lit("")).alias("term_raw"),
        normalize_term(F.col("search")).alias("term"),
        F.when(ps.isNull() | (ps == 0), F.lit(DEFAULT_PAGE_SIZE))
        .otherwise(F.least(ps, F.lit(MAX_PAGE_SIZE))).cast("int").alias("page_size"),
        F.when(pg.isNull() | (pg == 0), F.lit(1))
        .otherwise(F.least(pg, F.lit(LAST_PAGE))).cast("bigint").alias("page"),
    ).withColumn("rejected", (F.col("page_size") < 0) | (F.col("page") < 0))


def search_totals(parsed_requests: DataFrame, members: DataFrame) -> DataFrame:
    """Per search request: matching members and number of pages. A negative
    page size stops the job."""
    size = F.when(F.col("page_size") < 0, F.raise_error(F.lit("negative pageSize in search request"))).otherwise(
        F.col("page_size")).cast("int")
    req = search_requests(parsed_requests).withColumn("page_size", size)
    counts = (match_terms(members.select("full_name", "email", "refid"), req)
              .groupBy("term").agg(F.count(F.lit(1)).alias("total")))
    out = req.join(counts, "term", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return out.select(
        "seq", F.col("term_raw").alias("term"), "page_size", total.alias("total"),
        F.ceil(total / F.col("page_size")).cast("bigint").alias("pages"))


PAGE_COLUMNS = ["id", "full_name", "email", "phone", "refid", "referredby", "referrals",
                "is_admin", "created_at", "lang", "country"]


def page_members(parsed_requests: DataFrame, members: DataFrame) -> DataFrame:
    """The requested page of results per search request, newest first.
    Rejected requests get no rows."""
    req = search_requests(parsed_requests).filter(~F.col("rejected")).select("seq", "term", "page", "page_size")
    needed = req.select(F.max(F.col("page") * F.col("page_size"))).first()[0] or 0
    if needed <= 0:
        return _empty_pages(members, req)
    member_cols = members.select(*PAGE_COLUMNS)
    hits = match_terms(member_cols, req)
    order = [F.col("created_at").desc_nulls_first(), F.col("id")]
    if needed <= GROUP_LIMIT_ROWS:
        # row_number with a literal bound plans as a per-partition group
        # limit before the shuffle, so each term keeps only the rows some
        # page can show.
        w = Window.partitionBy("term").orderBy(*order)
        ranked = hits.withColumn("position", F.row_number().over(w).cast("bigint"))
    else:
        # Deep pages: a term matching most members is numbered over ranges
        # of its creation times instead of in one task.
        newest_first = F.coalesce(-F.unix_micros("created_at"), F.lit(-(2 ** 62)))
        ranked = keyed_row_number(materialize(hits.withColumn("_k", newest_first)), ["term"], "_k", order,
                                  "position").drop("_k")
    ranked = ranked.filter(F.col("position") <= F.lit(needed))
    # Each ranked row is copied once per page size used with its term and
    # joined to the requests on (term, page size, page number).
    sizes = req.select("term", "page_size").distinct()
    paged = (ranked.join(sizes, "term")
             .withColumn("page", F.floor((F.col("position") - 1) / F.col("page_size")) + 1))
    out = req.join(paged, ["term", "page_size", "page"])
    return out.select(
        "seq", "position", "id", "full_name", "email", "phone", "refid", "referredby",
        F.coalesce("referrals", F.lit(0)).alias("referrals"), "is_admin", "created_at",
        "lang", "country")


def _empty_pages(members: DataFrame, req: DataFrame) -> DataFrame:
    return (req.limit(0).join(members.limit(0), F.lit(False))
            .select("seq", F.lit(0).cast("bigint").alias("position"), *PAGE_COLUMNS))


def member_growth_daily(members: DataFrame) -> DataFrame:
    """New members per UTC day, how many named a sponsor, running total."""
    daily = (members.filter(F.col("created_at").isNotNull())
             .groupBy(utc_day("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("new_members"),
                  F.count_if(F.coalesce(js_trim("referredby"), F.lit("")) != "").alias("referred")))
    # One row per day reaches this window.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "new_members", "referred",
                        F.sum("new_members").over(w).cast("bigint").alias("running_total"))


DEFAULT_ALLOWED_COUNTRIES = ("US", "MX", "BR", "CL", "CO", "PE", "CA")


def flag_allowed_countries(members: DataFrame, codes=DEFAULT_ALLOWED_COUNTRIES) -> DataFrame:
    """Mark members whose country (trimmed, upper-cased) is on the list."""
    c = F.upper(js_trim("country"))
    return members.select("id", "country",
                          F.coalesce(c.isin(list(codes)), F.lit(False)).alias("allowed"))
