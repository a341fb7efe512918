"""stockflow: retail stock and sales analytics on Spark DataFrames.

Every public function takes DataFrames (or a session and paths) and returns a
lazy DataFrame; nothing is collected unless a function's job is to write.
"""

__version__ = "0.1.0"
