from pathlib import Path
from types import SimpleNamespace

import pytest
from hearthmap.sources import scratch
from hearthmap.sources.scratch import materialise, new_scratch_path, scratch_scope


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialise(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_path = Path(
            materialise(spark.range(3), "passing")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert scoped_path.exists() and spark.conf.get(
            "spark.checkpoint.dir", ""
        ) in str(scoped_path)
    assert not scoped_path.exists() and unscoped_df.count() == 3


@pytest.mark.parametrize(
    ("master", "local_folder"),
    [("yarn", "x"), ("local-cluster[2,1,512]", "x"), ("local", None)],
)
def test_raises_when_scratch_dir_is_unset_or_local_on_a_cluster(
    monkeypatch, master, local_folder
):
    monkeypatch.setattr(scratch, "_local_folder", local_folder)
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=stub_context), "anything"
        )
