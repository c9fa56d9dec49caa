"""Tables maintained incrementally from streams and change batches.

These jobs use no watermarks: late rows are never dropped, and results do not depend on row order
or batch boundaries. Each job stores its tables and checkpoints under one folder and resumes
from there on restart.
"""
