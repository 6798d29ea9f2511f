"""End-to-end batch jobs that read input paths, chain the operators and write the results."""
