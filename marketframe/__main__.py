"""Run the CLI with ``python -m marketframe`` or by passing this file to spark-submit."""

from marketframe.cli import main

main()
