"""Jobs over a folder of input tables.

Each public function takes a session and the folder holding the input tables
and returns a DataFrame.  Jobs compose the operators of ``vecrec.operators``;
jobs that keep intermediate results write them under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""
