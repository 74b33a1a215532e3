"""Jobs: one function per published table or report, taking a session and the input folder."""
