"""CLI entry point. Run ``python -m tripledger`` or pass this file to ``spark-submit``."""

from tripledger.cli import main

if __name__ == "__main__":
    main()
