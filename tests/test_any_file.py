"""Uploads and CSV files of unusual size and layout."""

import datetime as dt

import pytest

from ledgerkit.functions.numbers import strict_whole_number


def test_too_long_account_fails(spark):
    frame = spark.createDataFrame([("99999999999999999999",)], "account string")
    with pytest.raises(Exception, match="invalid code"):
        frame.select(strict_whole_number(frame["account"])).collect()
