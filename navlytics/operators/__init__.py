"""DataFrame -> DataFrame operators of the fund analytics workload."""
