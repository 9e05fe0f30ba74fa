"""``python -m newsmill.llm QUERY CORPUS OUTPUT`` runs one operator on a corpus folder."""

import argparse
import inspect

from newsmill.llm import queries
from newsmill.session import build_session

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m newsmill.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("corpus", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    given = parser.parse_args()
    _QUERIES[given.query](build_session(given.query), given.corpus).write.parquet(
        given.output
    )
