"""Named jobs over the shop's tables.

Each job takes a session and the folder holding the tables and returns the
job's result as a DataFrame; writing it to a sink is left to the caller or
to the streaming forms.  Where a job's result can also be stated in SQL, the
module keeps that statement as a constant, used to test the job.
"""
