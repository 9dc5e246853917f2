"""Apply one corpus operator to a whole corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from offblock.filesystem import exists
from offblock.llm import queries
from offblock.session import build_session

_QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.ppm_scores,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.nearest_neighbours,
    queries.source_mixture,
    queries.packed_sequences,
    queries.hilbert_shards,
    queries.packed_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, failing fast if the output directory already exists."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m offblock.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the names below"
    )
    parser.add_argument("corpus", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.name)
    if exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    queries_by_name[args.name](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
