"""Tests for the physical plan properties that determine job scalability."""

import re
from types import SimpleNamespace

import pytest

from castnet.cli import JOBS
from castnet.graph.network import Network
from castnet.operators.catalog import get_video_casts
from castnet.operators.pairs import count_cooccurrences
from castnet.sources.scratch import get_shared_folder
from castnet.sources.tables import read_table


@pytest.fixture
def explained(capsys):
    """Provide a function that lists a DataFrame's physical operators as `(name, description)`."""

    def get_physical_operators(df):
        capsys.readouterr()
        df.explain("formatted")
        return re.findall(
            r"^\(\d+\) (\w+)(.*?)\n\n", capsys.readouterr().out, re.M | re.S
        )

    return get_physical_operators


@pytest.fixture
def plan_of(cluster_like, data_set, explained):
    """Provide a function that lists a job's operators, using many splits to mimic a large table."""
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield lambda job: explained(JOBS[job](cluster_like, data_set("sf0.01")))
    cluster_like.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("job", "python_steps"),
    [
        ("extract_performers", 1),
        ("extract_video_cards", 1),
        ("extract_video_details", 1),
        ("extract_albums", 1),
        ("extract_structured_data", 0),
        ("extract_album_previews", 0),
        ("extract_photo_urls", 0),
    ],
)
def test_extraction_pushes_down_filter_parses_once_and_never_shuffles_html(
    plan_of, job, python_steps
):
    plan = plan_of(job)
    [scan] = [text for name, text in plan if name == "Scan"]
    [shuffle] = [text for name, text in plan if name == "Exchange"]
    assert "StringStartsWith(url" in scan
    assert "html" not in shuffle
    assert sum("Python" in name for name, _ in plan) == python_steps


def test_cooccurrence_count_prunes_columns_and_avoids_joins(spark, data_set, explained):
    records_df = read_table(spark, data_set("sf0.01"), "video_records")
    plan = explained(count_cooccurrences(get_video_casts(records_df), "members"))
    assert not any("Join" in name for name, _ in plan)
    assert (
        "struct<record_id:bigint,scraped_at:timestamp,url:string,performers:array"
        in plan[0][1]
    )


@pytest.mark.parametrize("job", ["hot_videos", "related_videos", "suggested_partners"])
def test_top_n_jobs_limit_before_shuffle_and_use_only_equi_joins(plan_of, job):
    plan = plan_of(job)
    assert any(name == "WindowGroupLimit" and "Partial" in text for name, text in plan)
    assert not any("Cartesian" in name or "NestedLoop" in name for name, _ in plan)


def test_graph_iteration_does_not_reshuffle_edges(cluster_like, explained):
    edges_df = cluster_like.range(1, 500).selectExpr(
        "id % 2 AS src", "id AS dst", "1 AS weight"
    )
    network = Network.from_ties(edges_df)
    with network.messenger() as messenger:
        plan = explained(messenger.send(cluster_like.range(500).toDF("slug")))
    shuffles = [
        text
        for name, text in plan
        if name == "Exchange" and "ENSURE_REQUIREMENTS" in text
    ]
    assert len(shuffles) == 1 and "_lane" in shuffles[0] and "dst" not in shuffles[0]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
