"""Tests for running a single operator from the command line."""

from tallyroll.llm.__main__ import main
from tests.llm.corpora import collect_by_id, make_documents


def test_cli_writes_query_result(spark, tmp_path):
    # The email address is fake test data.
    make_documents(spark, ["write to ana [at] example [dot] org", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["personal_data_spans", str(tmp_path), f"{tmp_path}/found"])
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/found"), "spans") == {
        0: "email:9:35",
        1: "",
    }
