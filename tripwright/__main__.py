"""Entry point for `python -m tripwright`."""

from tripwright.cli import main

if __name__ == "__main__":
    main()
