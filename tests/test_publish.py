"""Versioned publishing: readers always see one complete version."""

from __future__ import annotations

import os

from ledgerkit.sinks.tables import CURRENT_POINTER, current_version, publish_version, read_published


def test_publish_replaces_the_visible_version(spark, scratch):
    folder = os.path.join(scratch, "published")
    first = publish_version(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), folder)
    assert sorted(tuple(r) for r in read_published(spark, folder).collect()) == [(1, "a"), (2, "b")]
    second = publish_version(spark.createDataFrame([(3, "c")], "k int, v string"), folder)
    assert current_version(spark, folder) == second != first
    assert [tuple(r) for r in read_published(spark, folder).collect()] == [(3, "c")]
    names = set(os.listdir(folder))
    assert CURRENT_POINTER in names
    assert {os.path.basename(first), os.path.basename(second)} <= names  # earlier output is never deleted
    assert not [n for n in names if n.startswith("_pointer-")]
