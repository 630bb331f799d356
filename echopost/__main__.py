"""Entry point for ``python -m echopost`` and for spark-submit."""

from echopost.cli import main

if __name__ == "__main__":
    main()
