"""DataFrame-to-DataFrame operators. They read and write nothing themselves."""
