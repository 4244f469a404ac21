"""Training-data preparation for language models: archives, near-duplicate and repeated
text removal, personal data, licences, quality, scoring, decontamination, vector search
and sequence packing, each as a Spark job over whole tables."""
