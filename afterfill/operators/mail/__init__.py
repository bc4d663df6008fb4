"""Process the operations mailbox: match expected attachments, name them and select the version to ingest."""
