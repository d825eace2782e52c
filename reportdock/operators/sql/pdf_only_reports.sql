-- uses: named_files
SELECT versionid FROM named_files WHERE extension = 'pdf'
EXCEPT
SELECT versionid FROM named_files WHERE extension IN ('html', 'htm')
