from types import SimpleNamespace

import pytest

from shelfscope import session


def made_up_session(master, setting=None, context_dir=None):
    used = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: context_dir, setCheckpointDir=used.append)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: setting or default)), used


def test_shared_folder():
    spark, used = made_up_session("spark://host:7077", "/shared")
    assert session.shared_dir(spark) == "/shared" and used == ["/shared"]
    spark, used = made_up_session("local[4]", context_dir="/there")
    assert session.shared_dir(spark) == "/there" and not used
    spark, used = made_up_session("local[4]")
    assert used == [] and [session.shared_dir(spark)] == used
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            session.shared_dir(made_up_session(master)[0])
