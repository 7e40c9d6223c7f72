"""Run the CLI with ``python -m vouchercast`` or through ``spark-submit``."""

from vouchercast.cli import main

if __name__ == "__main__":
    main()
