"""Test the CLI, and check that tasks do not need this package installed on executors."""

import pickle
import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer

from tests.llm import support
from tripledger import cli
from tripledger.llm import queries
from tripledger.llm.__main__ import main
from tripledger.llm.licenses import scan_licenses

LOAD_WITHOUT_PACKAGE = """
import pickle, sys
from pyspark.core import broadcast

sys.modules["tripledger"] = None
broadcast._from_id = str
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    text = support.generate_text(1, 200)
    docs = support.documents(spark, [text, support.replace_random_words(text, 1, 1)])
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.toDF("item_id", "text").write.parquet(f"{data_dir}/benchmark.parquet")
    docs.selectExpr("doc_id", "doc_id AS quality", "0 AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_cli_runs_query(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    main(
        [
            "balanced_shards",
            f"--data-dir={corpus_dir}",
            "--num-shards=2",
            f"--save-to={tmp_path}/out",
        ]
    )
    assert dict(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "shard").collect()
    ) == {0: 0, 1: 1}


def test_cli_runs_license_and_revisit_queries(spark, tmp_path, monkeypatch):
    tables = {
        "files": "VALUES ('r', 'LICENSE', 'Released under the MIT License.'), ('r', 'a.py', 'x') t(repo, path, text)",
        "warc_records": """VALUES
            ('a', 'response', 'http://example.org', TIMESTAMP '2024-01-01', 200, array(('ETag', '1')), X'07'),
            ('b', 'revisit', 'http://example.org/', TIMESTAMP '2024-01-02', 304, array(('ETag', '1')), NULL)
            t(record_id, warc_type, target_uri, warc_date, http_status, http_headers, payload)""",
    }
    for name, sql in tables.items():
        spark.sql(sql).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, *columns):
        main([command, f"--data-dir={tmp_path}", f"--save-to={tmp_path}/{command}"])
        return dict(
            spark.read.parquet(f"{tmp_path}/{command}").select(*columns).collect()
        )

    assert run_command("repository_licenses", "path", "license") == {
        "LICENSE": "MIT",
        "a.py": "MIT",
    }
    assert run_command("revisit_contents", "record_id", "payload") == {"b": b"\x07"}


def test_tasks_deserialize_without_package_installed(spark, corpus_dir, monkeypatch):
    pickled_tasks = []
    original_dumps = CloudPickleSerializer.dumps
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda self, task: pickled_tasks.append(original_dumps(self, task))
        or pickled_tasks[-1],
    )
    scan_licenses(spark.sql("SELECT 'r' AS repo, 'p' AS path, 'text' AS text"))
    for query in (
        queries.benchmark_leaks,
        queries.near_duplicate_classes,
        queries.packed_sequences,
        queries.quality_grades,
        queries.repeated_span_removal,
        queries.token_length_histogram,
    ):
        query(spark, corpus_dir)
    assert pickled_tasks
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE],
        input=pickle.dumps(pickled_tasks),
        check=True,
    )
