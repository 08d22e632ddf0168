"""Job folders: removed on request, and only those that jobs made."""

import os

from starloom import session


def test_job_folders_are_removed_unless_kept(spark, monkeypatch):
    monkeypatch.setattr(session, "_workspaces", [])
    kept, never_written = session.new_workspace(spark, "kept", keep=True), session.new_workspace(spark, "unused")
    spark.range(3).write.parquet(kept)
    table = session.stored(spark.range(3), "passing")
    passing = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    assert table.count() == 3 and os.path.isdir(passing)
    session.remove_workspaces(spark)
    assert not os.path.exists(passing) and not os.path.exists(never_written)
    assert spark.read.parquet(kept).count() == 3
