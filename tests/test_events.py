"""Event and ridership tallies against DuckDB."""

import pytest

from quarry.plans import events
from table_checks import assert_matches_sql, data_dir


@pytest.mark.parametrize("job,sql", [(events.event_purchase_share, events.EVENT_PURCHASE_SHARE_SQL),
                                     (events.sunday_boardings, events.SUNDAY_BOARDINGS_SQL),
                                     (events.ridership_weekday_report, events.RIDERSHIP_WEEKDAY_SQL)])
def test_matches_sql(spark, job, sql):
    assert_matches_sql(job(spark, data_dir("sf0.01")), sql, "sf0.01")
