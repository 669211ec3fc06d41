"""Exports copy every report table that the source holds."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from carbonbook.sources.star import read_if_present


def test_only_a_missing_table_counts_as_absent(spark):
    folder = tempfile.mkdtemp()
    assert read_if_present(spark, f"{folder}/none.parquet") is None
    with pytest.raises(AnalysisException):
        read_if_present(spark, folder)  # there, but without any data file
