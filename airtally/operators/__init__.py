"""DataFrame transformations shared by batch and streaming jobs. They do not write to sinks."""
