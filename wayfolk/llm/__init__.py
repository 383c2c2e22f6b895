"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Filtering: quality, url_filter, decontamination
Deduplication: near_duplicates, repeats
Scanning: licenses, secret_scan
Search, mixing and archives: neighbours, mixing, warc
Prebuilt jobs that run on a directory of tables: jobs

The remaining modules contain shared utilities and the numerical routines that run on executors.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
