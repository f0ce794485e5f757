"""Break management: root cause analysis, ownership, case clustering and open item tracking."""
