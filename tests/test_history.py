"""Eligibility history and loss-making states against their SQL and the present customer-360 mart."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import history, regulatory
from riskloom.plans import jobs

from conftest import data_dir, duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_results_equal_their_sql(spark, folder):
    con = duck(data_dir(folder))
    assert rows_of(jobs.loss_making_by_state(spark, data_dir(folder))) == sql_rows(con, regulatory.LOSS_MAKING_BY_STATE_SQL)
    assert rows_of(jobs.eligibility_history(spark, data_dir(folder))) == sql_rows(con, history.ELIGIBILITY_HISTORY_SQL)


def test_what_still_holds_is_the_present_mart(spark, scratch):
    held = jobs.eligibility_history(spark, data_dir("odd")).where(F.col("valid_to").isNull())
    mart = jobs.mart_customer_360(spark, data_dir("odd"), scratch)
    columns = ["billing_zip", "card_network", "campaign_eligibility"]
    assert rows_of(held.select(columns)) == rows_of(mart.select(columns))
