"""Sources and sinks: action exports, the clean log, profiles, snapshots and submissions."""
