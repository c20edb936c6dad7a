"""Build, publish, search and audit an archive of satellite-scene metadata with Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
