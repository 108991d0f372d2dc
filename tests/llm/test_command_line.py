"""Tests for the command-line interface of the built-in jobs."""

from trackmart.llm.__main__ import main


def test_job_writes_parquet_output(spark, sample_dir, tmp_path):
    main(["formatted_chats", sample_dir, str(tmp_path / "chats")])
    chats = spark.read.parquet(str(tmp_path / "chats")).collect()
    assert chats and all(chat.formatted.startswith("<|im_start|>") for chat in chats)
