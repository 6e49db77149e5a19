"""The whole analysis run: extract, clean, profile, cohorts, basket rules, three files.

All three branches start from the same cleaned rows. Every branch is computed
and materialized before any file is written, so a failing branch fails the run
with nothing written. The files go to a new folder for this run, and one final
change puts it in force: a run that stops earlier leaves the previous one as it was.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame

from retailiq.operators.ranking import materialize
from retailiq.plans import baskets, cohorts, rfm, sales
from retailiq.sources import files
from retailiq.sources.star import Star

log = logging.getLogger(__name__)


def customer_analytics_batch(
    star: Star,
    output_dir: str,
    as_of=None,
    min_support: float = baskets.MINING_MIN_SUPPORT,
    min_lift: float = baskets.MINING_MIN_LIFT,
    offsets: list[int] | None = None,
) -> DataFrame:
    """Run the analysis for `as_of`; write the `profiles`, `retention` and `rules` CSV folders
    of a new run under `output_dir`; return the customer profiles.

    `sources.files.current_run` finds the run in force. Earlier runs stay until their owner removes them.
    """
    audit = sales.cleaning_audit(star).collect()[0]
    log.info(
        "cleaning: %s rows before, %s after, %s removed",
        audit["rows_before"],
        audit["rows_after"],
        audit["rows_removed"],
    )
    profiles = materialize(rfm.customer_profiles(star, as_of))
    matrix = materialize(cohorts.retention_matrix(star, offsets))
    rules = materialize(baskets.association_rules(star, min_support, min_lift))

    run = f"run-{uuid.uuid4().hex}"
    files.export_profiles(profiles, f"{output_dir}/{run}/profiles")
    files.export_retention(matrix, f"{output_dir}/{run}/retention")
    files.export_rules(rules, f"{output_dir}/{run}/rules")
    files.publish(star.spark, output_dir, run)
    return profiles
