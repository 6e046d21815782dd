"""Entry point for ``python -m haulscope`` and spark-submit."""

from haulscope.cli import main

if __name__ == "__main__":
    main()
