"""Domain-independent DataFrame operators that are robust to data skew."""

from pyspark import cloudpickle

from chargelens.operators import kd_tree, union_find

# These modules run inside tasks. Pickle them by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(kd_tree)
cloudpickle.register_pickle_by_value(union_find)
