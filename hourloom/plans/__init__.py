"""The named jobs. Each takes a session and the landing folder, and returns its result as a DataFrame.

Jobs that write take a folder for their output, and use scratch space without one. None changes the
landing folder. Most have a plain SQL statement of their result in `sql/`, which the tests hold them to.
"""
