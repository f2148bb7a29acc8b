"""Intermediate results inside and outside a block of compact stages."""

from pathlib import Path

import pytest

from vidtally.session import checkpoint_dir, compact_stages, cut_lineage


def test_compact_stages_are_removed(spark):
    def folders():
        return {p.name for p in Path(checkpoint_dir(spark).removeprefix("file:")).glob("vidtally-stages-*")}

    before = folders()
    with compact_stages(spark):
        rows = cut_lineage(spark.range(5).selectExpr("id", "if(id = 2, null, 'a') as text"))
        assert rows.inputFiles() and sorted(r.id for r in rows.where("text is not null").collect()) == [0, 1, 3, 4]
        assert len(folders() - before) == 1
    assert folders() == before
    with pytest.raises(ValueError), compact_stages(spark):
        cut_lineage(spark.range(5))
        raise ValueError
    assert folders() == before and not cut_lineage(spark.range(5)).inputFiles()
