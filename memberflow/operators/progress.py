"""Course progress: the progress matrix, quiz scoring, and the replay of
completion, resume and quiz commands into the next progress table.

The replay never folds a member's whole log in one task. A member's state
per content item only moves along a short chain (see ``chains``), the lock
of the gated program opens at most once (at the first eligible passed
quiz), and quiz eligibility only depends on when the entry book reached its
last unit. So the replay is a few grouped aggregates, two chain passes and
joins, all partitioned by member and content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.functions.numbers import js_number
from memberflow.functions.text import js_trim
from memberflow.functions.timeutil import utc_week_start
from memberflow.operators.chains import run_chains
from memberflow.operators.ordered import keyed_row_number
from memberflow.session import broadcast_if_small, cut_lineage, materialize
from memberflow.sources.tables import PROGRESS_COLUMNS

ENTRY_KEY = "ebook_abundance"
GATED_KEY = "truth_path"
# Answer key of the seven-question quiz, q1 .. q7.
QUIZ_KEY = ("C", "C", "B", "B", "B", "C", "C")
PASS_MARK = 6
QUESTIONS = tuple(f"q{i}" for i in range(1, 8))
ANSWER_LETTERS = ("A", "B", "C", "D")
# Largest catalog joined by broadcast.
MAX_BROADCAST_CATALOG = 100_000


@dataclass(frozen=True)
class CourseConfig:
    entry_key: str = ENTRY_KEY
    gated_key: str = GATED_KEY
    quiz_key: tuple = QUIZ_KEY
    pass_mark: int = PASS_MARK


DEFAULT_CONFIG = CourseConfig()


def active_entry_total(catalog: DataFrame, config: CourseConfig) -> int | None:
    """Units of the entry book, None if the catalog has no such active item."""
    row = catalog.filter((F.col("content_key") == config.entry_key) & F.col("is_active")).select("total_units").first()
    return None if row is None else int(row.total_units)


def dedupe_progress(progress: DataFrame) -> DataFrame:
    """One row per (user_id, content_key); repeated rows are copies."""
    return progress.dropDuplicates(["user_id", "content_key"])


# ---------------------------------------------------------------- matrix

def progress_matrix(members: DataFrame, catalog: DataFrame, progress: DataFrame,
                    config: CourseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Effective progress for every member and active content item."""
    item = F.struct("content_key", "content_type", F.col("sort_order").cast("int").alias("sort_order"),
                    F.col("total_units").cast("int").alias("total_units"))
    items = catalog.filter("is_active").agg(F.collect_list(item)).scalar()
    grid = (members.select(F.col("id").alias("user_id"), items.alias("items"))
            .select("user_id", F.explode("items").alias("c")).select("user_id", "c.*"))
    p = dedupe_progress(progress).select(
        "user_id", "content_key", F.col("current_unit").alias("p_cur"),
        F.col("resume_unit").alias("p_resume"), F.col("status").alias("p_status"),
        "unlocked_at", "started_at", "completed_at", "updated_at")
    j = grid.join(p, ["user_id", "content_key"], "left")
    total = F.col("total_units")
    cur = F.least(F.greatest(F.coalesce("p_cur", F.lit(0)), F.lit(0)), total)
    pct = F.when(total > 0, F.least(F.floor(cur.cast("double") / total.cast("double") * F.lit(100.0) + F.lit(0.5)),
                                    F.lit(100))).otherwise(0).cast("int")
    status = F.coalesce(F.col("p_status"), F.when(F.col("content_key") == config.entry_key, "unlocked")
                        .otherwise("locked"))
    return j.select(
        "user_id", "content_key", "content_type", "sort_order", "total_units",
        cur.cast("int").alias("current_unit"),
        F.coalesce("p_resume", F.lit(0)).cast("int").alias("resume_unit"),
        pct.alias("percent"), status.alias("status"),
        "unlocked_at", "started_at", "completed_at", "updated_at")


def course_funnel(matrix: DataFrame) -> DataFrame:
    """Members and mean percent per active content item and status."""
    return matrix.groupBy("content_key", "status").agg(
        F.count(F.lit(1)).alias("members"), F.avg(F.col("percent").cast("double")).alias("avg_percent"))


# ---------------------------------------------------------------- quizzes

def _answer(q: str) -> F.Column:
    return F.upper(js_trim(F.coalesce(F.try_element_at(F.col("answers"), F.lit(q)), F.lit(""))))


def grade(answers: list, config: CourseConfig = DEFAULT_CONFIG) -> tuple[F.Column, F.Column, F.Column]:
    """(complete, score, passed) of an attempt's normalized answers, q1 first."""
    complete, score = F.lit(True), F.lit(0)
    for answer, right in zip(answers, config.quiz_key):
        complete = complete & answer.isin(*ANSWER_LETTERS)
        score = score + (answer == right).cast("int")
    return complete, F.when(complete, score).cast("int"), complete & (score >= config.pass_mark)


def quiz_grade(config: CourseConfig = DEFAULT_CONFIG) -> tuple[F.Column, F.Column, F.Column]:
    """``grade`` of the answers as they were sent."""
    return grade([_answer(q) for q in QUESTIONS], config)


def score_quizzes(attempts: DataFrame, config: CourseConfig = DEFAULT_CONFIG) -> DataFrame:
    """seq, user_id, ts, complete, score, passed, and the normalized answers."""
    a = attempts.select("seq", "ts", "user_id", *[_answer(q).alias(q) for q in QUESTIONS])
    complete, score, passed = grade([F.col(q) for q in QUESTIONS], config)
    return a.select("seq", "ts", "user_id", complete.alias("complete"), score.alias("score"), passed.alias("passed"),
                    *QUESTIONS)


def quiz_item_stats(scored: DataFrame, config: CourseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per question: complete attempts, correct ones, and the commonest wrong letter."""
    keyed = F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer"),
                               F.lit(k).alias("key")) for q, k in zip(QUESTIONS, config.quiz_key)])
    per = (scored.filter(F.col("complete")).select(F.explode(keyed).alias("x"))
           .groupBy("x.question", "x.answer", "x.key").agg(F.count(F.lit(1)).alias("n")))
    wrong = F.col("answer") != F.col("key")
    agg = per.groupBy("question").agg(
        F.sum("n").alias("attempts"),
        F.sum(F.when(~wrong, F.col("n")).otherwise(0)).alias("correct"),
        F.min_by(F.when(wrong, F.col("answer")),
                 F.when(wrong, F.struct((-F.col("n")).alias("neg"), F.col("answer")))).alias("mcw"))
    skeleton = scored.sparkSession.createDataFrame([(q,) for q in QUESTIONS], "question string")
    j = skeleton.join(agg, "question", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("bigint")
    return j.select("question", attempts.alias("attempts"), correct.alias("correct"),
                    F.when(attempts > 0, correct.cast("double") / attempts.cast("double"))
                    .alias("share_correct"),
                    F.col("mcw").alias("most_common_wrong"))


def entry_eligible_static(progress: DataFrame, total: int | None, config: CourseConfig) -> DataFrame:
    """(user_id) of members whose stored entry-book row makes them eligible;
    ``total`` are the book's units, None if it isn't offered."""
    if total is None:
        return progress.limit(0).select("user_id")
    return (dedupe_progress(progress)
            .filter((F.col("content_key") == config.entry_key) & (F.col("status") == "completed")
                    & (F.col("current_unit") >= total))
            .select("user_id"))


def quiz_outcome(scored_with_eligible: DataFrame) -> F.Column:
    return (F.when(~F.col("complete"), "QUIZ_INCOMPLETE")
            .when(~F.col("eligible"), "EBOOK_NOT_COMPLETED")
            .when(~F.col("passed"), "failed").otherwise("passed"))


def quiz_eligibility(scored: DataFrame, progress: DataFrame, catalog: DataFrame,
                     config: CourseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligibility and outcome of each attempt against the stored progress."""
    ok = entry_eligible_static(progress, active_entry_total(catalog, config), config).distinct() \
        .withColumn("_ok", F.lit(True))
    j = scored.join(ok, "user_id", "left").withColumn("eligible", F.coalesce("_ok", F.lit(False)))
    return j.select("seq", "user_id", "eligible", quiz_outcome(j).alias("outcome"))


# ---------------------------------------------------------------- replay

@dataclass
class ReplayResult:
    progress: DataFrame
    outcomes: DataFrame


def normalize_commands(commands: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed command fields: k (normalized key), u (number), is_int, unit
    (bigint or null), catalog total and active flag."""
    k = F.lower(js_trim(F.coalesce(F.col("content_key"), F.lit(""))))
    c = commands.select("seq", "ts", "user_id", "kind", k.alias("k"), js_number(F.col("unit")).alias("x"),
                        "answers")
    x = F.col("x")
    # The remainder, as floor() of a very large number is cut to a bigint.
    is_int = x.isNotNull() & (x % 1 == 0) & (F.abs(x) < F.lit(float("inf")))
    c = c.withColumn("is_int", F.coalesce(is_int, F.lit(False)))
    c = c.withColumn("unit", F.when(F.col("is_int") & (F.abs("x") < F.lit(9.0e18)), F.col("x").cast("bigint")))
    items = broadcast_if_small(catalog.select(
        F.col("content_key").alias("k"), F.col("total_units").cast("int").alias("total"), F.col("is_active").alias("active"),
        F.lit(True).alias("found")).dropDuplicates(["k"]), MAX_BROADCAST_CATALOG)
    return (c.join(items, "k", "left").withColumn("active", F.coalesce("active", F.lit(False)))
            .withColumn("found", F.coalesce("found", F.lit(False))))


def settled_outcome(config: CourseConfig = DEFAULT_CONFIG) -> F.Column:
    """The outcome of a normalized command that no member's progress can change,
    by the site's order of checks; null where the progress decides."""
    kind, x, is_int = F.col("kind"), F.col("x"), F.col("is_int")
    gated = F.col("k") == config.gated_key
    pre_complete = (F.when((F.col("k") == "") | ~is_int, "bad_request")
                    .when(~F.col("found") | ~F.col("active"), "CONTENT_NOT_FOUND")
                    .when((x < 1) | (x > F.col("total")), "INVALID_PROGRESS_UNIT"))
    pre_resume = (F.when(~F.col("k").isin(config.entry_key, config.gated_key), "UNSUPPORTED_CONTENT")
                  .when(~is_int, "bad_request")
                  .when(~F.col("found") | ~F.col("active"), "CONTENT_NOT_FOUND")
                  .when(gated, F.lit(None).cast("string"))
                  .when((x < 0) | (x > F.col("total")), "INVALID_RESUME_UNIT")
                  .otherwise("saved"))
    return (F.when(kind == "complete", pre_complete)
            .when(kind == "resume", pre_resume)
            .when(kind == "quiz", F.lit(None).cast("string"))
            .otherwise("unknown_kind"))


def replay_progress_log(progress: DataFrame, catalog: DataFrame, commands: DataFrame,
                        config: CourseConfig = DEFAULT_CONFIG) -> ReplayResult:
    """Apply commands (complete, resume, quiz; other kinds logged as
    unknown_kind) per member in seq order to the stored progress table."""
    catalog = materialize(catalog.select("content_key", "total_units", "is_active"))
    entry_total = active_entry_total(catalog, config)
    stored = materialize(dedupe_progress(progress))
    st = stored.select("user_id", F.col("content_key").alias("k"), F.col("status").alias("st_status"))
    kind = F.col("kind")
    x = F.col("x")
    gated = F.col("k") == config.gated_key
    entry = F.col("k") == config.entry_key

    cmds = normalize_commands(commands, catalog).withColumn("pre", settled_outcome(config))
    cmds = materialize(cmds.join(st, ["user_id", "k"], "left"))
    st_exists = F.col("st_status").isNotNull()
    opened_static = (st_exists & (F.col("st_status") != "locked")) | (entry & ~st_exists)
    base_cols = ["seq", "ts", "user_id", "kind", "k", "unit", "x", "total"]
    starts = stored.select("user_id", "content_key", F.col("current_unit").alias("cur0"))

    def chain_input(df, probe):
        return df.select(*base_cols, F.col("k").alias("content_key"),
                         F.greatest(F.least(F.col("x"), F.col("total") + 1), F.lit(-1)).cast("int").alias("u"),
                         probe.alias("probe"))

    stateless = cmds.filter(F.col("pre").isNotNull()).select(*base_cols, F.col("pre").alias("outcome"))
    free = cmds.filter(F.col("pre").isNull())

    # Pass A: completions on every item except the gated program.
    a_all = free.filter((kind == "complete") & ~gated)
    a_locked = a_all.filter(~opened_static).select(*base_cols, F.lit("CONTENT_LOCKED").alias("outcome"))
    a_in = a_all.filter(opened_static)
    a = materialize(run_chains(chain_input(a_in, F.lit(False)), starts))
    a_out = a.select(*base_cols, _complete_outcome(F.col("before")).alias("outcome"))

    # Quiz eligibility opens when the entry book reaches its last unit.
    if entry_total is not None:
        reach = (a.filter((F.col("k") == config.entry_key) & (x == entry_total)
                          & (F.col("before") == entry_total - 1))
                 .groupBy("user_id").agg(F.min("seq").alias("elig_from")))
        static_ok = entry_eligible_static(stored, entry_total, config) \
            .withColumn("elig_from", F.lit(-1).cast("bigint"))
        eligible_from = static_ok.unionByName(reach).groupBy("user_id").agg(F.min("elig_from").alias("elig_from"))
    else:
        eligible_from = stored.limit(0).select("user_id", F.lit(None).cast("bigint").alias("elig_from"))
    quizzes = score_quizzes(free.filter(kind == "quiz"), config).join(eligible_from, "user_id", "left")
    quizzes = quizzes.withColumn("eligible", F.coalesce(F.col("seq") > F.col("elig_from"), F.lit(False)))
    quizzes = materialize(quizzes.withColumn("outcome", quiz_outcome(quizzes)))
    q_out = quizzes.select("seq", "ts", "user_id", F.lit("quiz").alias("kind"),
                           F.lit(None).cast("string").alias("k"), F.lit(None).cast("bigint").alias("unit"),
                           F.lit(None).cast("double").alias("x"), F.lit(None).cast("int").alias("total"),
                           "outcome")

    # The gated program opens at the first passed quiz unless stored open.
    first_pass = (quizzes.filter(F.col("outcome") == "passed").groupBy("user_id")
                  .agg(F.min("seq").alias("pass_seq")))
    gst = st.filter(F.col("k") == config.gated_key).select(
        "user_id", (F.col("st_status") != "locked").alias("g_open"),
        F.col("st_status").isin("unlocked", "in_progress", "completed").alias("g_resume"))
    gate = (first_pass.join(gst, "user_id", "full_outer")
            .select("user_id", F.when(F.coalesce("g_open", F.lit(False)), F.lit(-1).cast("bigint"))
                    .otherwise(F.col("pass_seq")).alias("open_from"),
                    # Resuming asks for one of three statuses; a passed quiz only changes "locked".
                    F.when(F.coalesce("g_resume", F.lit(False)), F.lit(-1).cast("bigint"))
                    .when(~F.coalesce("g_open", F.lit(False)), F.col("pass_seq")).alias("resume_from")))

    # Pass B: gated completions and resumes after the program opened.
    g_open = F.coalesce(F.col("seq") > F.when(kind == "resume", F.col("resume_from")).otherwise(F.col("open_from")),
                        F.lit(False))
    # Read several times below; keeping these rows finds each member's opening once.
    g = cut_lineage(free.filter(gated & kind.isin("complete", "resume")).join(gate, "user_id", "left")
                    .select(*base_cols, g_open.alias("open")))
    g_locked = g.filter(~F.col("open")).select(*base_cols, F.lit("CONTENT_LOCKED").alias("outcome"))
    b = run_chains(chain_input(g.filter("open"), kind == "resume"), starts)
    b_out = b.select(*base_cols, F.when(kind == "complete", _complete_outcome(F.col("before")))
                     .otherwise(_resume_outcome(F.col("before"))).alias("outcome"))

    outcomes = materialize(stateless.unionByName(a_locked).unionByName(a_out).unionByName(q_out)
                           .unionByName(g_locked).unionByName(b_out))
    return ReplayResult(_next_progress(stored, outcomes, config), outcomes)


def _complete_outcome(before) -> F.Column:
    x = F.col("x")
    return (F.when(x <= before, "unchanged").when(x == before + 1, "advanced")
            .otherwise("PROGRESS_OUT_OF_SEQUENCE"))


def _resume_outcome(before) -> F.Column:
    x = F.col("x")
    return (F.when(x > F.least(F.col("total"), before + 1), "RESUME_OUT_OF_SEQUENCE")
            .when((x < 0) | (x > F.col("total")), "INVALID_RESUME_UNIT")
            .otherwise("saved"))


def _next_progress(stored: DataFrame, outcomes: DataFrame, config: CourseConfig) -> DataFrame:
    """Fold the outcomes of the replay into the stored progress table."""
    o = outcomes
    adv = (o["outcome"] == "advanced")
    res = (o["outcome"] == "saved")
    quiz = (o["outcome"] == "passed")
    ev = o.filter(adv | res | quiz).select(
        "user_id",
        F.when(quiz, F.lit(config.gated_key)).otherwise(F.col("k")).alias("content_key"),
        "seq", "ts", F.col("x").cast("int").alias("u"), "total",
        F.when(adv, "adv").when(res, "res").otherwise("quiz").alias("t"))
    t = F.col("t")
    seq = F.col("seq")
    summ = ev.groupBy("user_id", "content_key").agg(
        F.max_by(F.struct("u", "total"), F.when(t == "adv", seq)).alias("last_adv"),
        F.min_by("ts", F.when(t == "adv", seq)).alias("first_adv_ts"),
        F.min(F.when(t == "adv", seq)).alias("first_adv_seq"),
        F.min_by("ts", F.when((t == "adv") & (F.col("u") >= F.col("total")), seq)).alias("done_ts"),
        F.max_by(F.struct("u", "ts"), F.when(t == "res", seq)).alias("last_res"),
        F.min_by(F.struct("seq", "ts"), F.when(t == "res", seq)).alias("first_res"),
        F.min_by("ts", F.when(t == "quiz", seq)).alias("first_quiz_ts"),
        F.min(F.when(t == "quiz", seq)).alias("first_quiz_seq"),
        F.max(F.when(t == "quiz", seq)).alias("last_quiz_seq"),
        F.max_by("ts", F.when(t == "quiz", seq)).alias("last_quiz_ts"),
        F.max_by("ts", F.when(t == "adv", seq)).alias("last_adv_ts"),
        F.max(F.when(t == "adv", seq)).alias("last_adv_seq"),
    )
    s = stored.withColumn("_exists", F.lit(True))
    j = s.join(summ, ["user_id", "content_key"], "full_outer")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    has_adv = F.col("last_adv").isNotNull()
    has_res = F.col("last_res").isNotNull()
    has_quiz = F.col("first_quiz_ts").isNotNull()
    # A resume creates the entry-book row when it comes before any advance.
    res_creates = (~exists & (F.col("content_key") == config.entry_key) & F.col("first_res").isNotNull()
                   & (F.col("first_adv_seq").isNull() | (F.col("first_res.seq") < F.col("first_adv_seq"))))
    creating_res_ts = F.when(res_creates, F.col("first_res.ts"))
    creating_res_seq = F.when(res_creates, F.col("first_res.seq"))
    j = j.filter(exists | has_adv | has_quiz | res_creates)

    cur = F.when(has_adv, F.col("last_adv.u")).when(exists, F.col("current_unit")).otherwise(F.lit(0))
    status = (F.when(has_adv, F.when(F.col("last_adv.u") >= F.col("last_adv.total"), "completed")
                     .otherwise("in_progress"))
              .when(has_quiz & (~exists | (F.col("status") == "locked")), "unlocked")
              .when(exists, F.col("status"))
              .when(res_creates, "in_progress"))
    # Setters of unlocked_at (when null): advances, passed quizzes, the creating resume.
    unlock_ts = _min_seq_ts([(F.col("first_adv_seq"), F.col("first_adv_ts")),
                             (F.col("first_quiz_seq"), F.col("first_quiz_ts")),
                             (creating_res_seq, creating_res_ts)])
    start_ts = _min_seq_ts([(F.col("first_adv_seq"), F.col("first_adv_ts")),
                            (creating_res_seq, creating_res_ts)])
    upd_ts = _max_seq_ts([(F.col("last_adv_seq"), F.col("last_adv_ts")),
                          (F.col("last_quiz_seq"), F.col("last_quiz_ts")),
                          (creating_res_seq, creating_res_ts)])
    out = {
        "user_id": F.col("user_id"), "content_key": F.col("content_key"),
        "current_unit": cur.cast("int"), "status": status,
        "unlocked_at": F.coalesce(F.when(exists, F.col("unlocked_at")), unlock_ts),
        "started_at": F.coalesce(F.when(exists, F.col("started_at")), start_ts),
        "completed_at": F.coalesce(F.when(exists, F.col("completed_at")), F.col("done_ts")),
        "updated_at": F.coalesce(upd_ts, F.when(exists, F.col("updated_at"))),
        "resume_unit": F.when(has_res, F.col("last_res.u")).when(exists, F.col("resume_unit"))
        .otherwise(F.lit(0)).cast("int"),
        "resume_updated_at": F.when(has_res, F.col("last_res.ts")).when(exists, F.col("resume_updated_at")),
    }
    return j.select(*[out[c].alias(c) for c in PROGRESS_COLUMNS])


def _min_seq_ts(pairs) -> F.Column:
    arr = F.array(*[F.struct(sq.cast("bigint").alias("s"), ts.alias("t")) for sq, ts in pairs])
    return F.array_min(F.filter(arr, lambda e: e["s"].isNotNull()))["t"]


def _max_seq_ts(pairs) -> F.Column:
    arr = F.array(*[F.struct(sq.cast("bigint").alias("s"), ts.alias("t")) for sq, ts in pairs])
    return F.array_max(F.filter(arr, lambda e: e["s"].isNotNull()))["t"]


def ebook_completion_times(progress: DataFrame, config: CourseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members who completed the entry book, and the seconds it took."""
    p = progress.filter((F.col("content_key") == config.entry_key) & (F.col("status") == "completed")
                        & F.col("started_at").isNotNull() & F.col("completed_at").isNotNull())
    secs = F.floor((F.unix_micros("completed_at") - F.unix_micros("started_at")) / F.lit(1_000_000))
    return p.select("user_id", "started_at", "completed_at", secs.cast("bigint").alias("seconds"))


def weekly_velocity(outcomes: DataFrame) -> DataFrame:
    """Units completed per member and UTC week (weeks start on Monday).

    Counts the accepted unit completions of the replay (``advanced``), the
    contents they touched and finished, and, per member, the running total
    of units and the weeks since the member's previous active week, so a
    long gap points at a stalled learner. The grouped aggregate combines
    map-side, so a very active member still leaves one row per week; only
    those rows reach the per-member window.
    """
    adv = outcomes.filter(F.col("outcome") == "advanced")
    weekly = (adv.groupBy("user_id", utc_week_start("ts").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("units_completed"),
                   F.count_distinct("k").alias("contents_advanced"),
                   F.count_if(F.col("x") == F.col("total")).alias("contents_finished"),
                   F.min("ts").alias("first_at"), F.max("ts").alias("last_at")))
    w = Window.partitionBy("user_id").orderBy("week_start")
    prev = F.lag("week_start").over(w)
    return weekly.select(
        "user_id", "week_start", F.col("units_completed").cast("bigint").alias("units_completed"),
        F.col("contents_advanced").cast("bigint").alias("contents_advanced"),
        F.col("contents_finished").cast("bigint").alias("contents_finished"),
        F.sum("units_completed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint").alias("units_to_date"),
        (F.datediff("week_start", prev) / 7).cast("int").alias("weeks_since_previous"),
        "first_at", "last_at")


def unit_dropoff(progress: DataFrame, outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per unit of every active content: how many members reached it, how many
    stand exactly there, and the median seconds since the previous unit.

    Members are counted per position first, so what is summed from the last
    unit down is one row per unit. The median takes the middle rows of a
    range-wise numbering, so a unit that most members passed still spreads
    over many tasks.
    """
    items = catalog.filter(F.col("is_active") & (F.col("total_units") > 0)).select("content_key", "total_units")
    units = items.select("content_key", "total_units", F.explode(F.sequence(F.lit(1), "total_units")).alias("unit"))
    at = (dedupe_progress(progress).join(items, "content_key")
          .groupBy("content_key", F.least("current_unit", "total_units").alias("unit"))
          .agg(F.count(F.lit(1)).alias("here")))
    from_last = Window.partitionBy("content_key").orderBy(F.desc("unit"))
    here = F.coalesce("here", F.lit(0)).cast("bigint")
    counts = units.join(at, ["content_key", "unit"], "left").select(
        "content_key", "unit", F.sum(here).over(from_last).alias("reached"),
        F.when(F.col("unit") == F.col("total_units"), F.lit(0)).otherwise(here).cast("bigint").alias("stopped"))

    step = outcomes.filter(F.col("outcome") == "advanced").select(
        "user_id", F.col("k").alias("content_key"), F.col("x").cast("int").alias("unit"), F.unix_micros("ts").alias("us"))
    # A member advances to each unit at most once, so no group has more rows than the content has units.
    by_unit = Window.partitionBy("user_id", "content_key").orderBy("unit")
    took = materialize(step.select("content_key", "unit", (F.col("us") - F.lag("us").over(by_unit)).alias("took"),
                                   F.lag("unit").over(by_unit).alias("previous"))
                       .filter(F.col("previous") == F.col("unit") - 1).drop("previous"))
    numbered = keyed_row_number(took, ["content_key", "unit"], "took", ["took"], "place")
    size = took.groupBy("content_key", "unit").agg(F.count(F.lit(1)).alias("n"))
    # The middle row, or the middle two of an even number.
    middle = (numbered.join(F.broadcast(size), ["content_key", "unit"])
              .filter((F.col("place") * 2).between(F.col("n"), F.col("n") + 2))
              .groupBy("content_key", "unit").agg((F.avg("took") / 1_000_000).alias("median_seconds")))
    return counts.join(middle, ["content_key", "unit"], "left")


def quiz_attempt_summary(scored: DataFrame) -> DataFrame:
    """Per member who took the quiz: attempts, complete attempts, best score,
    and for members who reached a passing score, the attempts it took (the
    passing one included), when the first attempt and the first pass
    arrived (by seq) and the seconds between them.

    Scores only: whether a pass also unlocked content depends on the replay.
    The first passing seq is one row per member; the attempts join it on the
    member id, a join whose large side adaptive execution splits when one
    member holds many attempts.
    """
    s = scored.select("user_id", "seq", "ts", "complete", "score", "passed")
    first = s.groupBy("user_id").agg(F.min(F.when(F.col("passed"), F.col("seq"))).alias("first_pass_seq"))
    j = s.join(first, "user_id")
    fp = F.col("first_pass_seq")
    out = j.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("complete")).alias("complete_attempts"),
        F.max("score").alias("best_score"),
        F.max(fp).alias("first_pass_seq"),
        F.count_if(F.col("seq") <= fp).alias("_upto"),
        F.min_by("ts", "seq").alias("first_attempt_at"),
        F.min_by("ts", F.when(F.col("seq") == fp, F.col("seq"))).alias("first_pass_at"))
    secs = F.floor((F.unix_micros("first_pass_at") - F.unix_micros("first_attempt_at")) / F.lit(1_000_000))
    return out.select(
        "user_id", F.col("attempts").cast("bigint").alias("attempts"),
        F.col("complete_attempts").cast("bigint").alias("complete_attempts"), "best_score",
        F.when(fp.isNotNull(), F.col("_upto")).cast("bigint").alias("attempts_to_pass"),
        "first_attempt_at", "first_pass_at", secs.cast("bigint").alias("seconds_to_pass"))
