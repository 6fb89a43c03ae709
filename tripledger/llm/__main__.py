"""``python -m tripledger.llm``: one subcommand for each function in ``queries`` that reads a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from tripledger import cli
from tripledger.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and save its result or show the first rows."""
    commands = {
        name: function
        for name, function in cli.get_public_functions(queries).items()
        if "data_dir" in inspect.signature(function).parameters
    }
    parser = argparse.ArgumentParser(
        prog="python -m tripledger.llm", description="Prepare a corpus for training."
    )
    cli.run_command(parser, commands, argv)


if __name__ == "__main__":
    main()
