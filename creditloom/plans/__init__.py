"""Jobs: each reads its inputs, applies operators, publishes what it must and returns a DataFrame.

A job takes a session and a folder. One that publishes also takes ``output_dir``; without it, the
output goes to a new folder in the cluster's shared space.

A ``.sql`` file beside a job states the same result in plain SQL, for the tests to compare with.
"""
