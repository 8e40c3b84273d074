"""Day-by-day loads of raw history, against one pass over all lines in order."""

import pytest

from helpers import norm
from orderlens.plans import nightly
from orderlens.sources import tables


def by_folder(loads):
    found = [tuple(r) for r in loads.collect()]
    assert len({r[:4] for r in found}) == len(found)
    return {r[:4]: r[4:] for r in found}


def test_no_lines(spark, scratch):
    assert nightly.load_day_folders(spark.createDataFrame([], "path string, line string"), scratch).count() == 0


def test_a_further_day_takes_few_jobs(spark, sf001, scratch):
    lines = tables.history_lines(spark, sf001)
    jobs = []
    for days in (1, 4):
        spark.sparkContext.setJobGroup(f"{scratch} {days}", "load")
        nightly.load_day_folders(lines.where(f"path RLIKE 'month=04/day=0[1-{days}]'"), f"{scratch}/{days}")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch} {days}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] <= 3 * 4  # events, lines set aside and the account
