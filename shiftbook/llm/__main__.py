"""``python -m shiftbook.llm NAME DATA``: run a corpus query on a folder of tables."""

from shiftbook.catalog import get_module_queries
from shiftbook.cli import run_command
from shiftbook.llm import queries

if __name__ == "__main__":
    run_command(
        "shiftbook.llm", "Corpus preparation on Spark.", get_module_queries(queries)
    )
