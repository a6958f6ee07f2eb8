"""The onboarding job: purchases, their payment notices and signups together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.operators import onboarding, reconcile
from memberflow.session import materialize, output_root
from memberflow.sources import snapshots
from memberflow.sources import webhooks as wh
from memberflow.sources.requests import parse_requests
from memberflow.sources.tables import Tables


def replay_onboarding(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole job: session checks and signups in request order, each judged by its
    purchase as the payment notices received until then had left it.

    Writes the next members, aliases and checkouts, and the number of requests
    per route and outcome; returns one row per request.
    """
    t = Tables(spark, data_dir)
    requests = materialize(parse_requests(t.public_requests).filter(F.col("route").isin("verify_session", "create_account")))
    routed = wh.route_deliveries(wh.staged_deliveries(t.webhook_events))
    events = materialize(reconcile.deliveries_as_events(routed))
    outcomes, members, aliases, checkouts = onboarding.replay_onboarding(
        requests, t.checkouts, events, t.members, t.email_aliases)
    snapshots.write_tables(out_root or output_root(spark), snapshots.new_version(), {
        "members": members, "email_aliases": aliases, "checkouts": checkouts,
        "onboarding_outcome_counts": outcomes.groupBy("route", "outcome").count()})
    return outcomes
