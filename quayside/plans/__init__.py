"""Jobs: each public function takes ``(spark, root, ...)``, where ``root`` is the folder
holding the input tables, and returns a lazy DataFrame (writers return what they read
back).  Parameters that belong to one dataset (dates, thresholds, lists) are keyword
arguments with documented defaults.
"""
