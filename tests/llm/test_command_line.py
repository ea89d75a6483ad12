from starmart.llm.__main__ import main
from starmart.llm.queries import page_articles
from tests.support import to_multiset


def test_cli_writes_report(spark, small_source, tmp_path):
    output_path = str(tmp_path / "articles")
    main(["page-articles", "--corpus", small_source, "--output", output_path])
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        page_articles(spark, small_source)
    )
