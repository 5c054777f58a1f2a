"""Entry point for ``python -m cabshare`` and for ``spark-submit``."""

from cabshare.cli import main

if __name__ == "__main__":
    main()
