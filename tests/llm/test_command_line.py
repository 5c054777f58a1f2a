"""Tests for the corpus operator CLI."""

from cabshare.llm.__main__ import OPERATORS, main
from cabshare.sources.tables import read_table


def test_html_extraction_writes_one_row_per_page(spark, small_corpus_dir, tmp_path):
    main(
        [
            "html_extraction",
            "--data-dir",
            small_corpus_dir,
            "--output",
            f"{tmp_path}/texts",
        ]
    )
    pages = read_table(spark, small_corpus_dir, "pages")
    assert spark.read.parquet(f"{tmp_path}/texts").count() == pages.count()
    assert len(OPERATORS) == 10
