"""End-to-end CLI tests for every corpus job on Parquet input. The texts and email address are synthetic."""

import pytest

from fleetloom.llm.__main__ import JOBS, main
from fleetloom.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from fleetloom.llm.token_files import read_token_files
from fleetloom.llm.tokenizer import get_tokenizer_path
from tests.llm.corpora import write_corpus
from tests.support import collect_sorted_rows

LETTER = "write to jo@example.org"
JUNK = "!! !! !!"

# Job name -> (job-specific arguments, output column to check, expected values ordered by doc_id).
CASES = {
    "exact-dedup": ([], "doc_id", [1, 3]),
    "near-dedup": ([], "doc_id", [1, 3]),
    "cut-passages": (["--window=2"], "text", [LETTER, "", JUNK]),
    "group-fingerprints": ([], "component_id", [1, 1, 3]),
    "redact": ([], "text", ["write to <email>", "write to <email>", JUNK]),
    "filter-quality": (["--labels={folder}/marks"], "doc_id", [1, 2]),
    "score-language": ([], "bits_per_byte < 8", [True] * 3),
    "mix": (['--weights={{"mail": 1}}', "--budget=2"], "doc_id", [1, 1, 2, 2]),
    "encode": (["--tokenizer={by_words}"], "length(id_bytes)", [28, 28, 12]),
    "write-shards": (["--tokenizer={by_bytes}", "--end-id=50256"], "start", [0, 8, 16]),
}


@pytest.mark.parametrize("job", [job.__name__.replace("_", "-") for job in JOBS])
def test_job_writes_expected_output(spark, tmp_path, job):
    folder = write_corpus(
        tmp_path, [(1, LETTER, "mail"), (2, LETTER, "mail"), (3, JUNK, "web")]
    )
    spark.sql("VALUES (1, 1), (3, 0) AS marks(doc_id, label)").write.parquet(
        f"{folder}/marks"
    )
    paths = {
        "folder": folder,
        "by_words": get_tokenizer_path(WORD_TOKENIZER_FILE),
        "by_bytes": get_tokenizer_path(BYTE_TOKENIZER_FILE),
    }
    job_args, column, expected = CASES[job]
    io_args = [f"--documents={folder}/documents.parquet", f"--out={folder}/out"]
    main([job, *io_args, *(arg.format(**paths) for arg in job_args)])
    result = (
        read_token_files(spark, f"{folder}/out")
        if job == "write-shards"
        else spark.read.parquet(f"{folder}/out")
    )
    assert [
        value
        for _, value in collect_sorted_rows(
            result.selectExpr("doc_id", f"{column} AS value")
        )
    ] == expected
