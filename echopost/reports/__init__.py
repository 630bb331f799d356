"""Read-only analyses of a service's input, output, stores and logs."""
