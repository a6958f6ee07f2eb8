"""Course progress queries and the progress replay job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions import sql_text as sq
from memberflow.operators import progress as ops
from memberflow.session import output_root
from memberflow.sources import snapshots
from memberflow.sources.tables import Tables


def progress_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.progress_matrix(t.members, t.content_catalog, t.content_progress)


def course_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.course_funnel(progress_matrix(spark, data_dir))


def _quizzes(t: Tables) -> DataFrame:
    return t.progress_commands.filter(F.col("kind") == "quiz")


def score_quizzes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ops.score_quizzes(_quizzes(Tables(spark, data_dir)))
    return s.select("seq", "user_id", "complete", "score", "passed")


def quiz_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quiz_item_stats(ops.score_quizzes(_quizzes(Tables(spark, data_dir))))


def quiz_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz attempts per member and how many it took to reach a passing score."""
    return ops.quiz_attempt_summary(ops.score_quizzes(_quizzes(Tables(spark, data_dir))))


def quiz_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.quiz_eligibility(ops.score_quizzes(_quizzes(t)), t.content_progress, t.content_catalog)


def _replay(spark: SparkSession, data_dir: str, kinds: tuple | None) -> ops.ReplayResult:
    t = Tables(spark, data_dir)
    cmds = t.progress_commands
    if kinds is not None:
        cmds = cmds.filter(F.col("kind").isin(*kinds))
    return ops.replay_progress_log(t.content_progress, t.content_catalog, cmds)


def _write(spark: SparkSession, res: ops.ReplayResult, out_root: str | None, log_cols) -> DataFrame:
    root = out_root or output_root(spark)
    if root:
        version = snapshots.new_version()
        snapshots.write_tables(root, version, {
            "content_progress": res.progress,
            "progress_outcomes": res.outcomes.select(*log_cols),
            "progress_outcome_counts": res.outcomes.groupBy("kind", "outcome").count(),
        })
    return res.outcomes


def apply_unit_completions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    res = _replay(spark, data_dir, ("complete",))
    out = _write(spark, res, out_root, ["seq", "kind", "outcome"])
    return out.select("seq", "user_id", F.col("k").alias("content_key"), "unit", "outcome")


def apply_resume_marks(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    res = _replay(spark, data_dir, ("resume",))
    out = _write(spark, res, out_root, ["seq", "kind", "outcome"])
    return out.select("seq", "user_id", F.col("k").alias("content_key"), "unit", "outcome")


def apply_quiz_unlocks(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    res = _replay(spark, data_dir, ("quiz",))
    out = _write(spark, res, out_root, ["seq", "kind", "outcome"])
    return out.select("seq", "user_id", "outcome")


def replay_progress(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole job: the next content_progress table after every command."""
    res = _replay(spark, data_dir, None)
    root = out_root or output_root(spark)
    if not root:
        return res.progress
    version = snapshots.new_version()
    paths = snapshots.write_tables(root, version, {
        "content_progress": res.progress,
        "progress_outcomes": res.outcomes.select("seq", "kind", "outcome"),
        "progress_outcome_counts": res.outcomes.groupBy("outcome").count(),
    })
    return snapshots.read_snapshot(spark, paths["content_progress"], res.progress.schema)


def ebook_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ebook_completion_times(_replay(spark, data_dir, None).progress)


def progress_velocity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each member completed per week in the replayed command log."""
    return ops.weekly_velocity(_replay(spark, data_dir, None).outcomes)


def unit_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where learners give up, unit by unit, after the whole command log."""
    res = _replay(spark, data_dir, ("complete", "quiz"))      # resume marks change no unit
    return ops.unit_dropoff(res.progress, res.outcomes, Tables(spark, data_dir).content_catalog)


# Reference SQL of the progress reports (default entry book and quiz key).
_DEDUP_PROGRESS_SQL = "(SELECT DISTINCT ON (user_id, content_key) * FROM content_progress)"

PROGRESS_MATRIX_SQL = f"""
SELECT m.id AS user_id, c.content_key, c.content_type, c.sort_order, c.total_units,
       CAST(least(greatest(coalesce(p.current_unit, 0), 0), c.total_units) AS INTEGER) AS current_unit,
       CAST(coalesce(p.resume_unit, 0) AS INTEGER) AS resume_unit,
       CAST(least(floor(CAST(least(greatest(coalesce(p.current_unit, 0), 0), c.total_units) AS DOUBLE)
                        / c.total_units * 100.0 + 0.5), 100) AS INTEGER) AS percent,
       coalesce(p.status, CASE WHEN c.content_key = 'ebook_abundance' THEN 'unlocked' ELSE 'locked' END) AS status,
       {sq.utc('p.unlocked_at')} AS unlocked_at, {sq.utc('p.started_at')} AS started_at,
       {sq.utc('p.completed_at')} AS completed_at, {sq.utc('p.updated_at')} AS updated_at
FROM members m CROSS JOIN (SELECT * FROM content_catalog WHERE is_active) c
LEFT JOIN {_DEDUP_PROGRESS_SQL} p ON p.user_id = m.id AND p.content_key = c.content_key
"""

COURSE_FUNNEL_SQL = f"""
SELECT content_key, status, count(*) AS members, avg(CAST(percent AS DOUBLE)) AS avg_percent
FROM ({PROGRESS_MATRIX_SQL}) GROUP BY 1, 2
"""

_ANSWERS_SQL = ", ".join(
    "upper(" + sq.trim("coalesce(answers['" + q + "'], '')") + ") AS " + q
    for q in ops.QUESTIONS)
_COMPLETE_SQL = " AND ".join(f"{q} IN ('A', 'B', 'C', 'D')" for q in ops.QUESTIONS)
_SCORE_SQL = " + ".join(f"CAST({q} = '{k}' AS INTEGER)" for q, k in zip(ops.QUESTIONS, ops.QUIZ_KEY))

SCORE_QUIZZES_SQL = f"""
WITH a AS (SELECT seq, user_id, {_ANSWERS_SQL} FROM progress_commands WHERE kind = 'quiz')
SELECT seq, user_id, ({_COMPLETE_SQL}) AS complete,
       CAST(CASE WHEN {_COMPLETE_SQL} THEN {_SCORE_SQL} END AS INTEGER) AS score,
       (({_COMPLETE_SQL}) AND ({_SCORE_SQL}) >= 6) AS passed
FROM a
"""

QUIZ_ELIGIBILITY_SQL = f"""
WITH s AS ({SCORE_QUIZZES_SQL}),
     ok AS (SELECT DISTINCT p.user_id FROM {_DEDUP_PROGRESS_SQL} p
            JOIN content_catalog c ON c.content_key = p.content_key
            WHERE p.content_key = 'ebook_abundance' AND c.is_active AND p.status = 'completed'
              AND p.current_unit >= c.total_units)
SELECT s.seq, s.user_id, ok.user_id IS NOT NULL AS eligible,
       CASE WHEN NOT s.complete THEN 'QUIZ_INCOMPLETE' WHEN ok.user_id IS NULL THEN 'EBOOK_NOT_COMPLETED'
            WHEN NOT s.passed THEN 'failed' ELSE 'passed' END AS outcome
FROM s LEFT JOIN ok ON s.user_id = ok.user_id
"""

QUIZ_ITEM_STATS_SQL = f"""
WITH a AS (SELECT {_ANSWERS_SQL} FROM progress_commands WHERE kind = 'quiz'),
     c AS (SELECT * FROM a WHERE {_COMPLETE_SQL}),
     k AS (SELECT * FROM (VALUES {", ".join(f"('{q}', '{k}')" for q, k in zip(ops.QUESTIONS, ops.QUIZ_KEY))})
           AS t(question, key)),
     x AS (SELECT k.question, k.key, CASE k.question {" ".join(f"WHEN '{q}' THEN c.{q}" for q in ops.QUESTIONS)}
                  END AS answer FROM c CROSS JOIN k),
     g AS (SELECT question, key, answer, count(*) AS n FROM x GROUP BY ALL)
SELECT k.question, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS attempts,
       CAST(coalesce(sum(g.n) FILTER (WHERE g.answer = g.key), 0) AS BIGINT) AS correct,
       CAST(sum(g.n) FILTER (WHERE g.answer = g.key) AS DOUBLE) / sum(g.n) AS share_correct,
       arg_min(g.answer, (-g.n, g.answer)) FILTER (WHERE g.answer <> g.key) AS most_common_wrong
FROM k LEFT JOIN g ON g.question = k.question GROUP BY k.question
"""

QUIZ_ATTEMPT_SUMMARY_SQL = f"""
WITH s AS (SELECT q.*, p.ts FROM ({SCORE_QUIZZES_SQL}) q JOIN progress_commands p USING (seq)),
     f AS (SELECT user_id, min(seq) FILTER (WHERE passed) AS fp FROM s GROUP BY 1),
     g AS (SELECT s.user_id, count(*) AS attempts, count(*) FILTER (WHERE complete) AS complete_attempts,
                  max(score) AS best_score, any_value(f.fp) AS fp,
                  count(*) FILTER (WHERE seq <= f.fp) AS upto,
                  arg_min(ts, seq) AS first_attempt_at,
                  arg_min(ts, seq) FILTER (WHERE seq = f.fp) AS first_pass_at
           FROM s JOIN f USING (user_id) GROUP BY s.user_id)
SELECT user_id, CAST(attempts AS BIGINT) AS attempts, CAST(complete_attempts AS BIGINT) AS complete_attempts,
       best_score, CAST(CASE WHEN fp IS NOT NULL THEN upto END AS BIGINT) AS attempts_to_pass,
       {sq.utc('first_attempt_at')} AS first_attempt_at, {sq.utc('first_pass_at')} AS first_pass_at,
       CAST(floor((epoch_us(first_pass_at) - epoch_us(first_attempt_at)) / 1e6) AS BIGINT) AS seconds_to_pass
FROM g
"""
