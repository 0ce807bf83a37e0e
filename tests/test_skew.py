"""Jobs stay exact when one facility and one person hold over a third of all doses.

The hot rows are made up for the test: copies of real doses moved onto one
facility code and one ID number.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same
from vaxlake.plans import cleaning, reports, star
from vaxlake.session import new_run_dir


@pytest.fixture(scope="module")
def skewed(spark, sf_small):
    folder = new_run_dir(spark, "test-skew")
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(sf_small):
        if name.endswith(".parquet") and name != "dosis_covid.parquet":
            shutil.copy(os.path.join(sf_small, name), os.path.join(folder, name))
    events = spark.read.parquet(os.path.join(sf_small, "dosis_covid.parquet"))
    hot = events.withColumns({
        "unicodigo": F.lit("000001"),
        "num_iden": F.lit("0999999999"),
        "id_vac_depu": F.concat(F.lit("9"), F.col("id_vac_depu")),
    })
    events.unionByName(hot).coalesce(1).write.parquet(os.path.join(folder, "dosis_covid.parquet"))
    return folder


JOBS = [
    (reports.daily_doses_by_facility, reports.DAILY_DOSES_BY_FACILITY_SQL),
    (reports.key_duplicate_doses, reports.KEY_DUPLICATE_DOSES_SQL),
    (reports.drop_duplicate_events, reports.DROP_DUPLICATE_EVENTS_SQL),
    (reports.dose_sequence_anomalies, reports.DOSE_SEQUENCE_ANOMALIES_SQL),
    (reports.late_arrivals_report, reports.LATE_ARRIVALS_REPORT_SQL),
    (reports.link_person_records, reports.LINK_PERSON_RECORDS_SQL),
    (reports.exact_duplicate_doses, reports.EXACT_DUPLICATE_DOSES_SQL),
    (cleaning.clean_covid_events, cleaning.CLEAN_COVID_EVENTS_SQL),
    (star.build_person_dimension, star.BUILD_PERSON_DIMENSION_SQL),
]


@pytest.mark.parametrize("job,sql", [pytest.param(j, s, id=j.__name__) for j, s in JOBS])
def test_hot_keys_stay_exact(spark, skewed, job, sql):
    assert_same(job(spark, skewed), skewed, sql)
