SELECT gz_file FROM sample_manifest WHERE note = 'NORMAL'
