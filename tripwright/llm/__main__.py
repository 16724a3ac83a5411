"""Entry point for `python -m tripwright.llm` and for spark-submit."""

from tripwright.llm.cli import parse_arguments, run
from tripwright.session import build_session

if __name__ == "__main__":
    run(parse_arguments(), build_session())
