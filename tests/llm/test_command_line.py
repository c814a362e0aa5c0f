import pytest

from tests.llm.support import collect_sorted_by_id, read_sorted_records
from tillwatch.llm.__main__ import main
from tillwatch.llm.sharding import read_slot_map


def test_job_writes_all_rows_and_accepts_job_specific_options(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    map_dir = str(tmp_path / "map")
    main(["balanced_shards", sample_dir, output_dir, "--map-folder", map_dir])
    rows = collect_sorted_by_id(spark.read.parquet(output_dir))
    slot_to_shard = read_slot_map(spark, map_dir).owners
    assert [row.doc_id for row in rows] == [
        doc["doc_id"] for doc in read_sorted_records(sample_dir, "documents")
    ]
    assert all(row.shard == slot_to_shard[row.virtual_slot] for row in rows)


def test_saved_model_can_be_reused_in_later_run(spark, sample_dir, tmp_path):
    first_dir, second_dir, model_dir = (
        str(tmp_path / name) for name in ("first", "second", "model")
    )
    main(["url_verdicts", sample_dir, first_dir, "--save-to", model_dir])
    main(["url_verdicts", sample_dir, second_dir, "--model", model_dir])
    assert collect_sorted_by_id(spark.read.parquet(second_dir)) == collect_sorted_by_id(
        spark.read.parquet(first_dir)
    )
    with pytest.raises(SystemExit):
        main(
            [
                "url_verdicts",
                sample_dir,
                second_dir,
                "--model",
                model_dir,
                "--save-to",
                first_dir,
            ]
        )


def test_rejects_option_from_another_job(capsys):
    with pytest.raises(SystemExit):
        main(["url_verdicts", "tables", "out", "--map-folder", "map"])
    assert "unrecognized arguments" in capsys.readouterr().err
