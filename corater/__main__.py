"""Entry point for ``python -m corater`` and ``spark-submit corater/__main__.py``."""

from corater.cli import main

if __name__ == "__main__":
    main()
