"""Domain-agnostic DataFrame operators that avoid concentrating a hot key in a single task."""
