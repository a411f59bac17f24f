"""creditlens: loan-default scoring jobs on Spark."""
