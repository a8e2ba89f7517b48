SELECT DISTINCT gz_file, cohort, file_name, output_path FROM work_list
